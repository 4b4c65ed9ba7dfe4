"""Run one job from the command line.

    python -m habitlake <job> --tables DIR [--out PATH] [--show N] [--master URL]

``<job>`` is ``<module>.<function>`` of ``habitlake.plans`` (for example
``reports.status_agg`` or ``refresh.refresh_sql_results``). The result is written
as Parquet to ``--out`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from habitlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="habitlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="plans module and function, e.g. reports.status_agg")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for each input table")
    parser.add_argument("--out", help="write the result here as Parquet (overwrites)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master; omit when submitting to a cluster")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"habitlake.plans.{module_name}"), function_name)
    spark = build_session(f"habitlake-{function_name}", master=args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
