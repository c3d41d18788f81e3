"""Structured Streaming jobs.

* ``iot_country_co2`` - per-country reading counts and mean CO2, each reading once.
* ``film_text_sync``  - the film-text table kept in step with a change feed.
* ``device_status``   - the latest reading of every device.
* ``rental_alerts``   - who holds each copy, and alerts for overdue rentals.
* ``version_log``     - tables kept as a base and a log of later changes.
"""
