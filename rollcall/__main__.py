"""Command-line entry point: ``python -m rollcall ...``, or ``spark-submit rollcall/__main__.py ...``.

Runs the whole reconciliation once and prints the metrics row and the
same-job preview.  Example::

    python -m rollcall --feed s3://bucket/feed_people/ --registry s3://bucket/registry/ \\
        --export s3://bucket/exports/profile_csv --snapshots s3://bucket/snapshots --cache
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import build_session


def _feed_loader(spark: SparkSession, args) -> DataFrame:
    if args.feed_format == "parquet":
        return spark.read.parquet(args.feed)
    if args.feed_format == "json":
        from rollcall.sources.files import read_json_records

        return read_json_records(spark, args.feed)
    from rollcall.sources import feed_pages

    return feed_pages.ingest(spark.read.parquet(args.feed), prefix="")


def _registry_loader(spark: SparkSession, args) -> DataFrame:
    if args.registry_jdbc_url:
        from rollcall.sources.jdbc import read_jdbc

        with open(args.jdbc_properties, encoding="utf-8") as fh:
            props = json.load(fh)
        return read_jdbc(spark, args.registry_jdbc_url, args.registry, props, args.partition_column, args.jdbc_partitions)
    return spark.read.parquet(args.registry)


def main(argv: list[str] | None = None) -> None:
    """Parse the options, run the batch job once, and print its metrics row and preview."""
    p = argparse.ArgumentParser(prog="rollcall", description="Reconcile a feed roster with a registry roster.")
    p.add_argument("--feed", required=True, help="left roster: Parquet records, JSON record files or raw feed pages")
    p.add_argument("--feed-format", choices=["parquet", "json", "pages"], default="parquet")
    p.add_argument("--registry", required=True, help="right roster: Parquet path, or table name with --registry-jdbc-url")
    p.add_argument("--registry-jdbc-url")
    p.add_argument("--jdbc-properties", help="JSON file with user, password and driver")
    p.add_argument("--partition-column", default="person_id")
    p.add_argument("--jdbc-partitions", type=int, default=64)
    p.add_argument("--export", required=True, help="folder of the single-file CSV profile export")
    p.add_argument("--snapshots", help="folder of the source snapshots")
    p.add_argument("--cache", action="store_true", help="read each source through its snapshot")
    p.add_argument("--refresh", action="store_true", help="reload the sources and replace their snapshots")
    p.add_argument("--limit", type=int, default=0, help="cap each source at N rows for a trial run; 0 means no cap")
    p.add_argument("--multiplicity", choices=["pairs", "records"], default="pairs")
    p.add_argument("--attribute", default="job", help="column compared by the metrics and the preview")
    p.add_argument("--export-files", type=int, default=1, help="part files of the profile export")
    p.add_argument("--shuffle-partitions", type=int)
    args = p.parse_args(argv)
    if args.registry_jdbc_url and not args.jdbc_properties:
        p.error("--registry-jdbc-url needs --jdbc-properties")
    if args.cache and not args.snapshots:
        p.error("--cache needs --snapshots")

    from rollcall.plans import reconcile

    spark = build_session("rollcall", shuffle_partitions=args.shuffle_partitions)
    result = reconcile.run(
        spark,
        lambda: _feed_loader(spark, args),
        lambda: _registry_loader(spark, args),
        export_path=args.export,
        snapshot_dir=args.snapshots,
        cache=args.cache,
        refresh=args.refresh,
        limit=args.limit,
        multiplicity=args.multiplicity,
        export_files=args.export_files,
        attribute=args.attribute,
    )
    result.metrics.show(truncate=False)
    result.same_job_preview.show(truncate=False)


if __name__ == "__main__":
    main()
