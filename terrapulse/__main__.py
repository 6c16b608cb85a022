"""Command line: run the whole batch job, or one job writing its result as Parquet.

    python -m terrapulse run TABLES_DIR OUTPUT_DIR [--timestamp ISO] [RULES]
    python -m terrapulse run-csv FARMS READINGS OUTPUT_DIR [--timestamp ISO] [RULES]
    python -m terrapulse job NAME TABLES_DIR OUTPUT_DIR [--state-dir DIR]
    python -m terrapulse list

RULES are --low, --days and --critical, the thresholds of the alerts. FARMS and
READINGS are CSV files or folders of them. TABLES_DIR holds farms, sensor_readings and landing_files as Parquet.
Submit it with spark-submit or run it where a Spark session can start;
incremental and streaming jobs keep their state in --state-dir, so that a later
call goes on from there, or else in a new folder below spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from terrapulse import jobs
from terrapulse.config import DEFAULT_RULES, AlertRules
from terrapulse.plans.batch import RawInputs
from terrapulse.plans.full_run import run_pipeline
from terrapulse.session import builder


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m terrapulse")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="the whole batch run, writing every output")
    run.add_argument("tables_dir")
    from_csv = sub.add_parser("run-csv", help="the whole batch run from landed CSV files")
    from_csv.add_argument("farms")
    from_csv.add_argument("readings")
    for command in (run, from_csv):
        command.add_argument("output_dir")
        command.add_argument("--timestamp", help="execution timestamp recorded in lineage")
        command.add_argument("--low", type=float, default=DEFAULT_RULES.low, help="a day is dry below this mean moisture")
        command.add_argument("--days", type=int, default=DEFAULT_RULES.days, help="dry days in a row that raise an alert")
        command.add_argument("--critical", type=float, default=DEFAULT_RULES.critical, help="an alert is critical below this mean")
    one = sub.add_parser("job", help="one job, its result written as Parquet")
    one.add_argument("name", choices=job_names())
    one.add_argument("tables_dir")
    one.add_argument("output_dir")
    one.add_argument("--state-dir", help="where an incremental or streaming job keeps its state between calls")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = builder("terrapulse", shuffle_partitions=None).getOrCreate()
    if args.command in ("run", "run-csv"):
        if args.command == "run":
            raw = RawInputs.load(spark, args.tables_dir)
        else:
            raw = RawInputs.load_csv(spark, args.farms, args.readings)
        rules = AlertRules(args.low, args.days, args.critical)
        alerts = run_pipeline(raw, args.output_dir, rules, execution_timestamp=args.timestamp)
        print(f"{alerts.count()} low moisture alerts; outputs in {args.output_dir}")
    else:
        job = getattr(jobs, args.name)
        if args.state_dir and "state_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} keeps no state")
        settings = {"state_dir": args.state_dir} if args.state_dir else {}
        job(spark, args.tables_dir, **settings).write.mode("overwrite").parquet(args.output_dir)
        print(f"{args.name} written to {args.output_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
