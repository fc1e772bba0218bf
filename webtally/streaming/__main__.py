"""Start a streaming job from the command line.

    python -m webtally.streaming ingest --brokers host:9092 --topic log \\
        --store /data/store --checkpoint /data/ckpt/ingest
    python -m webtally.streaming page-views --landing /data/landing \\
        --store /data/store --checkpoint /data/ckpt/page_views

``site`` and ``ingest`` read tracker messages from Kafka (or ``--messages`` files):
``site`` keeps every report current, ``ingest`` only the logs. The other jobs read log
writes arriving as Parquet files under ``--landing``: ``fanout`` stores them, ``all`` and
the single reports also keep their tables current.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from webtally.config import apply_cluster_settings

from webtally.sources.messages import hit_stream, message_file_stream
from webtally.store import TableStore
from webtally.streaming import jobs, reports

def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="webtally.streaming")
    parser.add_argument("job", choices=["site", "ingest", "fanout", "all", *reports.REPORTS])
    parser.add_argument("--brokers")
    parser.add_argument("--topic")
    parser.add_argument("--messages", help="folder of message files instead of Kafka")
    parser.add_argument("--landing", help="folder where log-write files arrive")
    parser.add_argument("--store", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger", default="1 minute", help="processing-time interval")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"webtally-stream-{args.job}").getOrCreate()
    apply_cluster_settings(spark)
    store = TableStore(spark, args.store)
    trigger = {"processingTime": args.trigger}
    if args.job in ("site", "ingest"):
        messages = (message_file_stream(spark, args.messages) if args.messages
                    else hit_stream(spark, args.brokers, args.topic))
        job = reports.stream_site if args.job == "site" else jobs.stream_ingest
        query = job(messages, store, args.checkpoint, trigger=trigger)
    else:
        writes = jobs.log_write_stream(spark, args.landing)
        if args.job == "fanout":
            query = jobs.stream_fanout(writes, store, args.checkpoint, trigger=trigger)
        else:
            kept = tuple(reports.REPORTS) if args.job == "all" else (args.job,)
            query = reports.stream_reports(writes, store, args.checkpoint, kept, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
