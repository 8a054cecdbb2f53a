"""Composed jobs.

``report_jobs``, ``quality_jobs``, ``landing_jobs``, ``change_jobs`` and ``pipeline_jobs`` hold one
function per published query. Each takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from ``tables_dir`` and returns a lazy DataFrame (jobs that store tables write them under
a fresh folder of the shared checkpoint root and return the stored result read back).

``sql/`` holds DuckDB reference SQL for queries whose result SQL can state; tests compare each
query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL stored beside the jobs as ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
