"""Command line: ``python -m reviewlens refresh ...`` or ``python -m reviewlens show QUERY ...``.

``refresh`` runs the nightly refresh from raw exports into an output folder.
``show`` runs one query over a folder of input tables and prints its rows
(or writes them as Parquet with ``--out``); ``--set`` passes parameters such as
``genre=Action`` or ``start=2024-01-01``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reviewlens import jobs
from reviewlens.plans.nightly import nightly_refresh

QUERIES = {
    name: getattr(jobs, name)
    for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw exports -> cleaned tables, marts and reports")
    refresh.add_argument("--reviews", required=True)
    refresh.add_argument("--applications", required=True)
    refresh.add_argument("--genres")
    refresh.add_argument("--application-genres")
    refresh.add_argument("--application-categories")
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--format", default="csv", choices=["csv", "parquet"])
    refresh.add_argument("--uncapped", action="store_true", help="keep every reviewed game in the analytics mart")
    show = sub.add_parser("show", help="run one query over a folder of input tables")
    show.add_argument("query", choices=sorted(QUERIES))
    show.add_argument("--data", required=True)
    show.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the query, such as genre=Action"
    )
    show.add_argument("--rows", type=int, default=20)
    show.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("reviewlens").getOrCreate()
    if args.command == "refresh":
        raw = {
            "reviews": args.reviews,
            "applications": args.applications,
            "genres": args.genres,
            "application_genres": args.application_genres,
            "application_categories": args.application_categories,
        }
        counts = nightly_refresh(spark, raw, args.out, raw_format=args.format, games_limit=None if args.uncapped else 5000)
        counts.show(truncate=False)
    else:
        result = QUERIES[args.query](spark, args.data, **dict(setting.split("=", 1) for setting in args.set))
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
