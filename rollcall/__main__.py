"""Command line: the batch export run.

    python -m rollcall --input DIR --output DIR [--base-year 2023-24] [--next-year 2024-25]
    python -m rollcall --base-input DIR --next-input DIR [--lookup DIR] --output DIR

The first form reads one multi-year export (``<DIR>/<table>.parquet``); the
second reads one folder per academic year (``<DIR>/<table>_parquet``).

Reads the census tables under ``--input``, writes the segment fact, the
cohort fact and the state lookup as headed CSV exports under ``--output``
(replacing earlier ones), prints each export's row count and the elapsed
time, and exits with status 1 if an input table or a used column is missing
or the run fails. The Spark session is stopped either way.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from rollcall.plans.exports import run_exports
from rollcall.sources.tables import BASE_YEAR, NEXT_YEAR, Census, MissingInputError


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="rollcall", description=__doc__.splitlines()[0])
    p.add_argument("--input", help="folder holding <table>.parquet for each census table, all years")
    p.add_argument("--base-input", help="folder holding the base year's <table>_parquet folders")
    p.add_argument("--next-input", help="folder holding the next year's <table>_parquet folders")
    p.add_argument("--lookup", help="folder holding state_anemia.parquet (with --base-input)")
    p.add_argument("--output", required=True, help="folder the three CSV exports are written under")
    p.add_argument("--spark-ui", action="store_true", help="start Spark's web UI (off by default)")
    p.add_argument("--base-year", default=BASE_YEAR)
    p.add_argument("--next-year", default=NEXT_YEAR)
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    if not args.input and not (args.base_input and args.next_input):
        print("give --input, or both --base-input and --next-input", file=sys.stderr)
        return 2
    start = time.monotonic()
    spark = (SparkSession.builder.appName("rollcall-census-exports")
             .config("spark.ui.enabled", "true" if args.spark_ui else "false")
             .getOrCreate())
    try:
        if args.input:
            census = Census.read(spark, args.input, base_year=args.base_year, next_year=args.next_year)
        else:
            census = Census.read_periods(spark, args.base_input, args.next_input, base_year=args.base_year,
                                         next_year=args.next_year, lookup_root=args.lookup)
        run = run_exports(census, args.output)
        for name, rows in sorted(run.row_counts.items()):
            print(f"{name}: {rows} rows -> {run.path(name)}")
        return 0
    except MissingInputError as err:
        print(f"missing input: {err}", file=sys.stderr)
        return 1
    except Exception as err:
        print(f"run failed: {type(err).__name__}: {err}", file=sys.stderr)
        return 1
    finally:
        print(f"elapsed: {time.monotonic() - start:.1f} s")
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
