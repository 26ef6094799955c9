"""Ready-made queries over a snapshot: each takes a session and the snapshot's folder.

Reports only read. Jobs run in a sandbox, a new warehouse in shared scratch space that starts from
the snapshot's tables, and return what they wrote there. The snapshot itself never changes.

A module ``<name>_sql`` states the same results in DuckDB's SQL, for the tests to compare with.
"""
