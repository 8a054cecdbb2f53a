"""Command line: ``python -m rollcall`` (or ``spark-submit`` with this module as the script).

    run   one whole ETL run over a landing folder
    job   one published query over a folder of Parquet tables, written to Parquet
"""

from __future__ import annotations

import argparse
import importlib
import sys
from datetime import datetime, timezone

from rollcall.plans.pipeline import PipelineConfig, csv_loader, run_pipeline
from rollcall.session import build_session
from rollcall.sources.jdbc import JdbcTarget
from rollcall.sources.listing import list_landing

JOB_MODULES = ("report_jobs", "quality_jobs", "landing_jobs", "change_jobs", "pipeline_jobs")


def find_job(name: str):
    """The ``(spark, tables_dir)`` function called ``name`` in the job modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"rollcall.plans.{module_name}")
        for candidate in (f"{name}_job", name):
            if callable(getattr(module, candidate, None)):
                return getattr(module, candidate)
    raise SystemExit(f"no job named {name!r}")


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="rollcall")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="one whole ETL run")
    run.add_argument("--landing", required=True, help="landing folder with the snapshot CSVs")
    run.add_argument("--tables", required=True, help="folder for raw, ODS and report tables")
    run.add_argument("--ledger", required=True, help="ledger table of processed files")
    run.add_argument("--exports", required=True, help="folder for report CSV exports")
    run.add_argument("--skip-when", choices=("any", "all"), default="any")
    run.add_argument("--strict-flags", action="store_true")
    run.add_argument("--multi-line", action="store_true", help="allow quoted line breaks in CSVs")
    run.add_argument("--jdbc-url")
    run.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE")
    job = sub.add_parser("job", help="one published query, written as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    job.add_argument("--output", required=True)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = build_session()
    if args.command == "job":
        find_job(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.output)
        return 0
    jdbc = None
    if args.jdbc_url:
        jdbc = JdbcTarget(args.jdbc_url, dict(p.split("=", 1) for p in args.jdbc_property))
    folder, listing = list_landing(spark, args.landing)
    config = PipelineConfig(tables_root=args.tables, ledger_path=args.ledger,
                            export_dir=args.exports, landing_dir=folder,
                            skip_when=args.skip_when, strict_flags=args.strict_flags,
                            run_time=datetime.now(timezone.utc), jdbc=jdbc)
    result = run_pipeline(spark, listing, csv_loader(spark, args.multi_line), config)
    print(f"{result.status}: {dict(result.batch.chosen)}"
          + (f" -> {result.export_path}" if result.export_path else ""))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
