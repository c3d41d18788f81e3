"""Reusable relational building blocks.

* ``latest``      - latest row per key; rows at their group's maxima.
* ``audit``       - duplicate keys, dangling references, column rules.
* ``maintenance`` - snapshot transformations for deletes, key changes,
                    defaults and derived-table sync.
* ``checksum``    - chained digests over a distributed sort; fingerprints.
"""
