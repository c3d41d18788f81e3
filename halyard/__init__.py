"""halyard: batch and streaming analytics jobs on Spark DataFrames.

The package is organised by what a piece of code is:

* ``sources``   - readers and writers (CSV, JSON lines, Parquet, JDBC, SQL dumps,
                  range-partitioned Parquet).
* ``functions`` - column expressions built from Spark SQL built-ins.
* ``operators`` - reusable relational building blocks (latest row per key,
                  ordered string aggregation, chained digests, audits, snapshot
                  maintenance).
* ``plans``     - the named analyses, one module per data domain.
* ``streaming`` - Structured Streaming jobs.

Every function takes and returns lazy DataFrames unless it is documented as a
job that writes output.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
