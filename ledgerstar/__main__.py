"""Run one job from the command line (for a scheduler or spark-submit).

    python -m ledgerstar weekly_incremental_run /data/warehouse \\
        --window 2026-12-01 2026-12-31 --run-time 2027-01-04T02:15:00 --out /data/reports/run

    spark-submit --py-files ledgerstar.zip ledgerstar/__main__.py sales_summary /data/warehouse

Without ``--out`` the result's first rows are printed; with it the result is
written as Parquet to that new path, so nothing large passes through the driver.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from ledgerstar.config import DEFAULT_RUN, RunParams
from ledgerstar.plans import jobs


def job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerstar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the raw and extract tables")
    parser.add_argument("--window", nargs=2, metavar=("START", "END"),
                        type=dt.date.fromisoformat, help="load window, both days included")
    parser.add_argument("--run-time", type=dt.datetime.fromisoformat,
                        help="extraction and build time of the run")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="as-of date of reports")
    parser.add_argument("--warehouse", help="folder of the lasting warehouse that load runs "
                        "build on; made by the first run")
    parser.add_argument("--out", help="write the result here as Parquet")
    args = parser.parse_args(argv)

    run = RunParams(
        window_start=args.window[0] if args.window else DEFAULT_RUN.window_start,
        window_end=args.window[1] if args.window else DEFAULT_RUN.window_end,
        run_ts=args.run_time or DEFAULT_RUN.run_ts,
        as_of=args.as_of or DEFAULT_RUN.as_of,
        age_as_of=(args.run_time.date() if args.run_time else DEFAULT_RUN.age_as_of),
        warehouse=args.warehouse,
    )
    spark = SparkSession.builder.appName(f"ledgerstar-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, run)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
