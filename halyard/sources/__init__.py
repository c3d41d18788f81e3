"""Readers and writers.

* ``files``       - CSV (inferred, text, declared schema), JSON lines, Parquet.
* ``jdbc``        - relational databases, with connection settings passed in.
* ``dumps``       - SQL dump files held as lines of text.
* ``partitioned`` - range-partitioned Parquet and pruned reads.
* ``schemas``     - declared schemas of the delivered files.
"""
