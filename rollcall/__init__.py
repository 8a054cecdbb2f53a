"""rollcall: a Spark-native engine that turns course-attendance snapshots into reporting tables.

The package is organised by role:

- ``functions``: column expressions shared by every job (presence rule, rounding, label fill).
- ``operators``: DataFrame -> DataFrame transforms (deduplication, joins, the attendance
  marts, data-quality checks, landing-folder and ledger logic, sampling and sketches).
- ``sources``: reading and writing (header CSV with typing, Parquet tables, JDBC, CSV export,
  landing-folder listing).
- ``plans``: composed jobs: the whole ETL run and one entry per published query.
- ``streaming``: Structured Streaming variants (file pick-up, streaming dedup and report).
"""

__version__ = "0.1.0"
