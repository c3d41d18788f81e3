"""Column expressions built from Spark SQL built-ins (no Python UDFs).

* ``dates`` - date parsing, year ranges, integer text, month bounds.
* ``text``  - display names and first-letter capitalisation.
"""
