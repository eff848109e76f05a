"""Command line: run one query over a tables folder and write or show its result.

    python -m cinestat tag_stats /data/tables --out /results/tag_stats
    python -m cinestat catalog_report /data/films.csv --work /results/report
    python -m cinestat stream_visit_count /landing --work /shared/streams/visits
    spark-submit --py-files cinestat.zip cinestat/__main__.py top_per_tag /data/tables

Without ``--out`` the first rows are printed. ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cinestat.plans import catalog, crawl, files, jobs, streams, visits

MODULES = [catalog, visits, crawl, files, jobs, streams]


def available() -> dict:
    """Query name -> function of (spark, tables_dir), from the plan modules."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the query and write or print its result."""
    parser = argparse.ArgumentParser(prog="cinestat", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result to this new folder as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--work", help="folder of a stream or job; reuse it to resume the stream or replace the job's results")
    parser.add_argument("--list", action="store_true", help="print the query names")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables_dir:
        parser.error(f"unknown query or missing tables folder: {args.query}")
    spark = SparkSession.builder.appName(f"cinestat-{args.query}").getOrCreate()
    fn = queries[args.query]
    if args.work and "work_dir" in fn.__code__.co_varnames:
        result = fn(spark, args.tables_dir, work_dir=args.work)
    else:
        result = fn(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
