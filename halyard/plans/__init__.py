"""Named analyses, one module per data domain.

* ``candy``      - candy counts per state and colour.
* ``bikes``      - bike-trip loading and busiest destinations.
* ``fire``       - fire-department dispatch loading and yearly statistics.
* ``iot``        - device readings: battery alerts and per-country profiles.
* ``flights``    - flight delay labels, top delays, extracts and exports.
* ``hr``         - HR reports over valid-time history, title status, top salaries.
* ``hr_quality`` - HR audits, cascading deletes, range-partitioned copies, dump loads.
* ``hr_verify``  - HR load verification: chained digests, fingerprints, manifests.
* ``rental``     - film rental catalogue, sales, balances and stock.
* ``film_text``  - keeping the derived film-text table in step with film changes.

Functions named ``*_job(spark, root)`` read ``<root>/<table>.parquet`` and run
one analysis with its default parameters.
"""
