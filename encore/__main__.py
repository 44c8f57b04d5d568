"""Command line: ``python -m encore <command> ...`` (or ``spark-submit -m`` style).

Commands:
    refresh      full warehouse rebuild from a folder of staging tables into a store
    incremental  incremental warehouse update from the rows landed after the stored mark
    ingest       land a backlog folder (or Kafka topics) into staging, then stop
    top-artists  print the top artists of a store's wide table
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from encore.plans import incremental, reports, warehouse
from encore.plans.store import WarehouseStore
from encore.session import use_utc
from encore.sources.tables import read_staging
from encore.streaming.ingest import landing_summary, start_ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="encore", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "incremental"):
        c = sub.add_parser(name)
        c.add_argument("--data", required=True, help="folder with listen_events, songs, state_codes")
        c.add_argument("--store", required=True, help="warehouse store folder (shared storage)")
    c = sub.add_parser("ingest")
    c.add_argument("--backlog", help="folder or file of topic messages (Parquet)")
    c.add_argument("--kafka", help="JSON object of Kafka source options")
    c.add_argument("--staging", required=True)
    c.add_argument("--checkpoint", required=True)
    c = sub.add_parser("top-artists")
    c.add_argument("--store", required=True)
    c.add_argument("-k", type=int, default=10)
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = use_utc(SparkSession.builder.appName(f"encore-{args.command}").getOrCreate())
    if args.command in ("refresh", "incremental"):
        listens = read_staging(spark, args.data, "listen_events")
        songs = read_staging(spark, args.data, "songs")
        states = read_staging(spark, args.data, "state_codes")
        store = WarehouseStore(spark, args.store)
        if args.command == "refresh":
            warehouse.refresh_warehouse(spark, listens, songs, states, store).show()
        else:
            print(incremental.incremental_refresh(spark, store, listens, songs, states).count(),
                  "wide rows")
    elif args.command == "ingest":
        source = json.loads(args.kafka) if args.kafka else {"path": args.backlog}
        query = start_ingest(spark, source, args.staging, args.checkpoint,
                             trigger={"availableNow": True})
        query.awaitTermination()
        if args.backlog:
            landing_summary(spark, spark.read.parquet(args.backlog), args.staging).show()
    elif args.command == "top-artists":
        store = WarehouseStore(spark, args.store)
        reports.top_artists(store.read("analytics", "wide_streams"), k=args.k).show(truncate=False)


if __name__ == "__main__":
    main()
