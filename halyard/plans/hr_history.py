"""HR histories side by side: one record of department, title and salary over time, and the raises that title changes bring.

Dates are days, so an employee has at most one row per day at each step here,
however many rows the sources hold for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halyard.sources import files

HR_EMPLOYMENT_HISTORY_SQL = """
WITH p AS (
  SELECT emp_no, from_date, to_date, dept_no, NULL AS title, NULL AS salary FROM dept_emp
  UNION ALL SELECT emp_no, from_date, to_date, NULL, title, NULL FROM titles
  UNION ALL SELECT emp_no, from_date, to_date, NULL, NULL, salary FROM salaries),
days AS (SELECT emp_no, from_date AS d FROM p WHERE from_date < to_date UNION SELECT emp_no, to_date FROM p WHERE from_date < to_date),
slices AS (SELECT emp_no, d, lead(d) OVER (PARTITION BY emp_no ORDER BY d) AS e FROM days),
held AS (
  SELECT s.emp_no, d, e, string_agg(DISTINCT dept_no, ',' ORDER BY dept_no) AS departments,
         string_agg(DISTINCT title, ',' ORDER BY title) AS titles, max(salary) AS salary
  FROM slices s JOIN p ON s.emp_no = p.emp_no AND from_date <= d AND to_date >= e GROUP BY ALL),
marked AS (
  SELECT *, coalesce(lag((e, departments, titles, salary)) OVER w IS DISTINCT FROM (d, departments, titles, salary), true) AS starts
  FROM held WHERE coalesce(departments, titles, salary::VARCHAR) IS NOT NULL WINDOW w AS (PARTITION BY emp_no ORDER BY d)),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY emp_no ORDER BY d) AS run FROM marked)
SELECT emp_no, min(d) AS from_date, max(e) AS to_date, any_value(departments), any_value(titles), any_value(salary)
FROM runs GROUP BY emp_no, run
"""

HR_PROMOTION_RAISES_SQL = """
WITH steps AS (SELECT emp_no, from_date AS day, min(title) AS title FROM titles GROUP BY ALL),
changes AS (
  SELECT * FROM (SELECT *, lag(title) OVER (PARTITION BY emp_no ORDER BY day) AS previous_title FROM steps) WHERE title <> previous_title),
pays AS (SELECT emp_no, from_date AS day, max(salary) AS pay FROM salaries WHERE salary IS NOT NULL GROUP BY ALL),
rated AS (
  SELECT c.*, b.pay AS pay_before, a.pay AS pay_after FROM changes c
  ASOF LEFT JOIN pays b ON c.emp_no = b.emp_no AND c.day > b.day
  ASOF LEFT JOIN pays a ON c.emp_no = a.emp_no AND c.day <= a.day)
SELECT year(day)::INT AS year, previous_title, title, count(*) AS changes,
       count(*) FILTER (pay_before > 0 AND pay_after IS NOT NULL) AS rated,
       avg((pay_after - pay_before) / pay_before) FILTER (pay_before > 0 AND pay_after IS NOT NULL) AS avg_raise
FROM rated GROUP BY ALL
"""


def employment_history(dept_emp: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Departments, titles and highest salary of every employee over time, a row per period in which none of them changes.

    The periods of the three histories are cut at the turn of each year and
    joined within (employee, year), so a long history is spread over many keys
    and no year compares a period with more than its 366 days.
    """
    kinds = {"dept_no": dept_emp, "title": titles, "salary": salaries}
    periods = reduce(DataFrame.unionByName, (
        df.select("emp_no", "from_date", "to_date", *[F.col(c) if c == name else F.lit(None).cast(kinds[c].schema[c].dataType).alias(c) for c in kinds])
        for name, df in kinds.items()
    )).where("emp_no IS NOT NULL AND from_date < to_date").distinct()
    # Nothing starts after the last year, so it can hold all that is still open.
    last = periods.agg(F.year(F.max("from_date"))).first()[0] or 0
    year = F.least(F.year("from_date"), F.lit(last)), F.least(F.year(F.date_sub("to_date", 1)), F.lit(last))
    end = F.when(F.col("year") < last, F.make_date(F.col("year") + 1, F.lit(1), F.lit(1))).otherwise(F.col("to_date"))
    parts = periods.withColumn("year", F.explode(F.sequence(*year))).withColumns({
        "starts": F.greatest("from_date", F.when(F.year("from_date") < F.col("year"), F.make_date("year", F.lit(1), F.lit(1)))), "ends": F.least("to_date", end)})
    days = parts.select("emp_no", "year", F.explode(F.array("starts", "ends")).alias("day")).distinct()
    slices = days.withColumn("until", F.lead("day").over(Window.partitionBy("emp_no", "year").orderBy("day"))).where("until IS NOT NULL")

    def listed(name: str) -> Column:
        values = F.array_sort(F.collect_set(name))
        return F.when(F.size(values) > 0, F.array_join(values, ","))

    state = ["departments", "titles", "salary"]
    held = (
        slices.join(parts, ["emp_no", "year"]).where("starts <= day AND ends >= until").groupBy("emp_no", "day", "until")
        .agg(listed("dept_no").alias("departments"), listed("title").alias("titles"), F.max("salary").alias("salary"))
        .where("departments IS NOT NULL OR titles IS NOT NULL OR salary IS NOT NULL")
    )
    in_time = Window.partitionBy("emp_no").orderBy("day")
    goes_on = F.lag(F.struct("until", *state)).over(in_time).eqNullSafe(F.struct("day", *state))
    return (
        held.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(in_time))
        .groupBy("emp_no", "run", *state).agg(F.min("day").alias("from_date"), F.max("until").alias("to_date"))
        .select("emp_no", "from_date", "to_date", *state)
    )


def promotion_raises(titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Number of title changes per year and kind, and the mean raise from the last pay before to the first from that day on.

    Changes and pays of an employee are merged in time order, where each change
    finds the nearest pay on either side.
    """
    steps = titles.groupBy("emp_no", F.col("from_date").alias("day")).agg(F.min("title").alias("title"))
    steps = steps.withColumn("previous_title", F.lag("title").over(Window.partitionBy("emp_no").orderBy("day")))
    pays = salaries.where("salary IS NOT NULL").groupBy("emp_no", F.col("from_date").alias("day")).agg(F.max("salary").alias("pay"))
    merged = steps.where("title != previous_title").unionByName(pays, allowMissingColumns=True)
    by_employee = Window.partitionBy("emp_no")
    paid = F.col("pay").isNotNull()  # on one day, a change comes before the pay that starts with it
    before = by_employee.orderBy("day", paid).rowsBetween(Window.unboundedPreceding, -1)
    after = by_employee.orderBy(F.desc("day"), F.desc(paid)).rowsBetween(Window.unboundedPreceding, -1)
    near = merged.withColumns({"pay_before": F.last("pay", ignorenulls=True).over(before), "pay_after": F.last("pay", ignorenulls=True).over(after)})
    rated = (F.col("pay_before") > 0) & F.col("pay_after").isNotNull()
    raised = (F.col("pay_after") - F.col("pay_before")) / F.col("pay_before")
    return (
        near.where("title IS NOT NULL").groupBy(F.year("day").alias("year"), "previous_title", "title")
        .agg(F.count("*").alias("changes"), F.count_if(rated).alias("rated"), F.avg(F.when(rated, raised)).alias("avg_raise"))
    )


def employment_history_job(spark: SparkSession, root: str) -> DataFrame:
    return employment_history(*(files.table(spark, root, name) for name in ("dept_emp", "titles", "salaries")))


def promotion_raises_job(spark: SparkSession, root: str) -> DataFrame:
    return promotion_raises(files.table(spark, root, "titles"), files.table(spark, root, "salaries"))
