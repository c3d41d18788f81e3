"""Declared schemas of the delivered files.

CSV columns bind to a declared schema by position in the file, so the order of
the fields below is the column order of the files.
"""

from pyspark.sql import types as T

# Bike-share trips: twelve columns in file order.
TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("bikeid", T.IntegerType()),
        T.StructField("tripduration", T.IntegerType()),
        T.StructField("from_station_id", T.IntegerType()),
        T.StructField("from_station_name", T.StringType()),
        T.StructField("to_station_id", T.IntegerType()),
        T.StructField("to_station_name", T.StringType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthyear", T.IntegerType()),
    ]
)

# The same trip schema written as a DDL string.
TRIPS_DDL = (
    "trip_id BIGINT, starttime STRING, stoptime STRING, bikeid INT, tripduration INT, "
    "from_station_id INT, from_station_name STRING, to_station_id INT, "
    "to_station_name STRING, usertype STRING, gender STRING, birthyear INT"
)

# Fire-department unit dispatches: 28 columns in file order.
FIRE_CALLS_SCHEMA = T.StructType(
    [
        T.StructField("CallNumber", T.IntegerType()),
        T.StructField("UnitID", T.StringType()),
        T.StructField("IncidentNumber", T.IntegerType()),
        T.StructField("CallType", T.StringType()),
        T.StructField("CallDate", T.StringType()),
        T.StructField("WatchDate", T.StringType()),
        T.StructField("CallFinalDisposition", T.StringType()),
        T.StructField("AvailableDtTm", T.StringType()),
        T.StructField("Address", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("Zipcode", T.IntegerType()),
        T.StructField("Battalion", T.StringType()),
        T.StructField("StationArea", T.StringType()),
        T.StructField("Box", T.StringType()),
        T.StructField("OriginalPriority", T.StringType()),
        T.StructField("Priority", T.StringType()),
        T.StructField("FinalPriority", T.IntegerType()),
        T.StructField("ALSUnit", T.BooleanType()),
        T.StructField("CallTypeGroup", T.StringType()),
        T.StructField("NumAlarms", T.IntegerType()),
        T.StructField("UnitType", T.StringType()),
        T.StructField("UnitSequenceInCallDispatch", T.IntegerType()),
        T.StructField("FirePreventionDistrict", T.StringType()),
        T.StructField("SupervisorDistrict", T.StringType()),
        T.StructField("Neighborhood", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("RowID", T.StringType()),
        T.StructField("Delay", T.FloatType()),
    ]
)

# Device readings as JSON-lines fields, in the alphabetical order that JSON
# inference produces.
IOT_SCHEMA = T.StructType(
    [
        T.StructField("battery_level", T.LongType()),
        T.StructField("c02_level", T.LongType()),
        T.StructField("cca2", T.StringType()),
        T.StructField("cca3", T.StringType()),
        T.StructField("cn", T.StringType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("device_name", T.StringType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("lcd", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("scale", T.StringType()),
        T.StructField("temp", T.LongType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Flight departures: every column is text.
FLIGHTS_COLUMNS = ["date", "delay", "distance", "origin", "destination"]
