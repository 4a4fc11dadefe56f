"""Command-line interface with one subcommand per job. The process exits with an error if the job fails."""

from __future__ import annotations

import json
import logging
import uuid
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillvoice.functions.lexicon import KeywordRules
from tillvoice.learning import classifiers
from tillvoice.plans import (
    end_to_end,
    exchange,
    history,
    load,
    maintain,
    publish,
    scheduled,
)
from tillvoice.plans.build import LakeBuild
from tillvoice.queries import all_queries
from tillvoice.reports import dashboard
from tillvoice.schemas import FEEDS, SALES, TWEET_REVIEWS_SCHEMA, TWEETS, Feed
from tillvoice.session import build_session
from tillvoice.sources.catalog import DEFAULT_DATABASE, register_gold
from tillvoice.sources.csv_files import read_csv_stream
from tillvoice.sources.lake import TABLE_FORMATS, Lake
from tillvoice.sources.topics import FolderTopic, KafkaTopic, Topic
from tillvoice.streaming import lateness, layers, mentions, monitors

# Stream name -> (job function, input feeds, whether the job takes keyword rules to label tweets).
STREAMS = {
    "bronze-sales": (layers.stream_bronze_sales, [SALES], False),
    "bronze-tweets": (layers.stream_bronze_tweets, [TWEETS], False),
    "silver-sales": (layers.stream_silver_sales, [SALES], False),
    "silver-tweets": (layers.stream_silver_tweets, [TWEETS], True),
    "sales-vs-complaints": (layers.stream_sales_vs_complaints, [SALES, TWEETS], True),
    "hourly-complaints": (monitors.stream_hourly_complaints, [TWEETS], True),
    "complaint-sessions": (monitors.stream_complaint_sessions, [TWEETS], True),
    "defect-alerts": (monitors.stream_defect_alerts, [TWEETS], True),
    "order-mentions": (mentions.stream_order_mentions, [SALES, TWEETS], True),
    "late-messages": (lateness.stream_late_messages, [SALES], False),
}

TRAINERS = {
    "complaint": classifiers.learn_complaint_category,
    "negativity": classifiers.learn_negative_score,
    "product": classifiers.learn_missing_products,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillvoice").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        execute(spark, args)
    finally:
        spark.stop()


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command. DataFrames are shown or written to ``--output``; other results are printed as JSON."""
    result = args.command(Lake(spark, args.lake, args.table_format), args)
    if not isinstance(result, DataFrame):
        print(json.dumps(result or {}))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def run_command(lake: Lake, args: Namespace) -> dict:
    """Run the end-to-end pipeline on a folder of CSV files and register the results in the catalog."""
    return end_to_end.run_from_folder(args.folder, lake, args.database)


def publish_command(lake: Lake, args: Namespace) -> dict:
    """Publish valid CSV records to a feed's topic and quarantine the invalid ones."""
    feed = FEEDS[args.feed]
    counts = publish.publish_csv(
        args.csv,
        feed,
        _get_topic(lake, args, feed),
        lake,
        not args.single_line,
        args.repair,
    )
    return asdict(counts)


def watch_command(lake: Lake, args: Namespace) -> None:
    """Watch a folder and publish each new CSV file exactly once."""
    feed = FEEDS[args.feed]
    records_df = read_csv_stream(lake.spark, args.csv, feed, args.max_batch)
    layers.stream_files(
        records_df, feed, _get_topic(lake, args, feed), lake, args.every
    ).awaitTermination()


def load_command(lake: Lake, args: Namespace) -> dict:
    """Overwrite both bronze tables with a full load of their topics."""
    return load.load_topics(
        {name: _get_topic(lake, args, feed).read() for name, feed in FEEDS.items()},
        lake,
    )


def load_new_command(lake: Lake, args: Namespace) -> dict:
    """Append the messages beyond the stored offsets to both bronze tables."""
    new_messages = _read_unloaded_messages(lake, args)
    return {
        name: load.load_new_messages(messages_df, FEEDS[name], lake)
        for name, messages_df in new_messages.items()
    }


def quarantine_command(lake: Lake, args: Namespace) -> DataFrame:
    """Quarantine messages that cannot be fully parsed into bronze and count them by reason."""
    quarantined_df = load.quarantine_messages(
        {name: _get_topic(lake, args, feed).read() for name, feed in FEEDS.items()},
        lake,
    )
    return quarantined_df.groupBy("feed", "reason").count().orderBy("feed", "reason")


def build_command(lake: Lake, args: Namespace) -> dict:
    """Rebuild silver and gold from bronze."""
    build = LakeBuild(lake, args.run_id or uuid.uuid4().hex, _build_keyword_rules(args))
    return {
        "run_id": build.run_id,
        "sales_vs_complaints": [row.asDict() for row in build.run()],
    }


def upsert_command(lake: Lake, args: Namespace) -> DataFrame:
    """Upsert new order lines from the sales topic into silver sales."""
    with load.unread_by(
        lake.table("silver.sales"), _get_topic(lake, args, SALES), SALES
    ) as (updates_df, commit_metadata):
        return (
            maintain.upsert_sales(updates_df, lake, commit_metadata)
            .groupBy("merge_action")
            .count()
            .orderBy("merge_action")
        )


def refresh_command(lake: Lake, args: Namespace) -> None:
    """Upsert new messages from the tweet topic into silver tweets and refresh the product complaints table."""
    with load.unread_by(
        lake.table("silver.tweets"), _get_topic(lake, args, TWEETS), TWEETS
    ) as (updates_df, commit_metadata):
        maintain.refresh_product_complaints(
            updates_df, lake, _build_keyword_rules(args), commit_metadata
        )


def rebuild_command(lake: Lake, args: Namespace) -> dict:
    """Rebuild all tables from the topics, register gold, and report each table's location for direct reads."""
    messages_by_feed = {
        name: _get_topic(lake, args, feed).read() for name, feed in FEEDS.items()
    }
    return scheduled.rebuild_lake(
        messages_by_feed, lake, args.database, _build_keyword_rules(args)
    )


def update_command(lake: Lake, args: Namespace) -> dict:
    """Incrementally update bronze, silver and all gold tables with new messages from the topics."""
    return {
        "changed": scheduled.update_lake(
            _read_unloaded_messages(lake, args), lake, _build_keyword_rules(args)
        )
    }


def record_command(lake: Lake, args: Namespace) -> None:
    """Update the order line history from new sales messages, or from bronze sales with --from-bronze."""
    if args.from_bronze:
        history.update_sales_history(lake.read("bronze.sales"), lake)
        return
    with load.unread_by(
        lake.table(history.VERSIONS_TABLE), _get_topic(lake, args, SALES), SALES
    ) as (updates_df, commit_metadata):
        history.update_sales_history(updates_df, lake, commit_metadata)


def as_of_command(lake: Lake, args: Namespace) -> DataFrame:
    """Read a point-in-time snapshot of the order lines from their history."""
    return history.read_lines_as_of(
        lake, args.time if args.time.tzinfo else args.time.replace(tzinfo=UTC)
    )


def backfill_command(lake: Lake, args: Namespace) -> None:
    """Backfill the given months of silver sales from bronze."""
    maintain.backfill_months(lake.read("bronze.sales"), lake, args.months)


def stream_command(lake: Lake, args: Namespace) -> None:
    """Start a streaming job, or resume it from its checkpoint."""
    job, feeds, uses_keyword_rules = STREAMS[args.job]
    options = {"rules": _build_keyword_rules(args)} if uses_keyword_rules else {}
    streams = [_get_topic(lake, args, feed, args.max_batch).stream() for feed in feeds]
    job(*streams, lake=lake, every=args.every, **options).awaitTermination()


def register_command(lake: Lake, args: Namespace) -> DataFrame:
    """Recreate the reporting database over the gold tables and show its category report."""
    register_gold(lake, args.database)
    return dashboard.category_report(lake.spark, args.database)


def dashboard_command(lake: Lake, args: Namespace) -> DataFrame:
    """Compute all dashboard metrics from the gold tables."""
    return dashboard.build_panel_metrics(lake)


def report_command(lake: Lake, args: Namespace) -> DataFrame:
    """Compare sales and complaints, filtered by region, category and date range."""
    filters = dashboard.Filters(
        args.region, args.category, args.first_day, args.last_day
    )
    return dashboard.filtered_report(
        lake.read("silver.sales"), lake.read("silver.tweets"), filters
    )


def train_command(lake: Lake, args: Namespace) -> DataFrame:
    """Train a classifier on manually labelled silver tweets and save the model with its holdout metrics."""
    reviews_df = lake.spark.read.schema(TWEET_REVIEWS_SCHEMA).parquet(args.reviews)
    return TRAINERS[args.label](lake.read("silver.tweets"), reviews_df, args.model)


def score_command(lake: Lake, args: Namespace) -> DataFrame:
    """Score the silver tweets with a saved model."""
    return classifiers.TextClassifier.load(args.model).predict(
        lake.read("silver.tweets").select("tweet_id", "text")
    )


def query_command(lake: Lake, args: Namespace) -> DataFrame:
    """Run a named query against the lake, or against a data folder passed as --lake."""
    return all_queries()[args.name](lake.spark, lake.root)


def show_command(lake: Lake, args: Namespace) -> DataFrame:
    """Read a lake table, such as gold.product_complaints."""
    table = lake.table(args.table)
    return table.version(args.version).read() if args.version else table.read()


def compact_command(lake: Lake, args: Namespace) -> dict:
    """Compact a lake table's small files into larger ones."""
    return {"version": lake.table(args.table).compact().number}


def import_command(lake: Lake, args: Namespace) -> dict:
    """Overwrite a lake table with data from an external table."""
    return {"rows": exchange.import_table(lake, args.table, args.path, args.format)}


def export_command(lake: Lake, args: Namespace) -> None:
    """Export a lake table to a standalone folder."""
    exchange.export_table(lake, args.table, args.path, args.format)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillvoice",
        description="Order lines and complaints, from raw files to reports.",
    )
    parser.add_argument(
        "--lake", required=True, help="the folder or URI that holds the tables"
    )
    parser.add_argument(
        "--table-format",
        choices=TABLE_FORMATS,
        help="for tables written anew; default: as they are",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    parser.add_argument(
        "--spark-log", default="ERROR", metavar="LEVEL", help="Spark's own log level"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_adders: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_option in option_adders:
            add_option(subparser)
        return subparser

    add_command("run", run_command, _add_database_option).add_argument(
        "folder", help="holds the folders sales and tweets"
    )
    publish_parser = add_command(
        "publish", publish_command, _add_csv_options, _add_topic_options
    )
    publish_parser.add_argument(
        "--repair",
        action="store_true",
        help="first respell sales numbers such as $1,204.50",
    )
    publish_parser.add_argument(
        "--single-line",
        action="store_true",
        help="no cell has a line break, so files can be split",
    )
    add_command(
        "watch",
        watch_command,
        _add_csv_options,
        _add_topic_options,
        _add_trigger_option,
    )
    add_command("load", load_command, _add_topic_options)
    add_command("load-new", load_new_command, _add_topic_options)
    add_command(
        "quarantine", quarantine_command, _add_topic_options, _add_output_options
    )
    add_command("build", build_command, _add_rules_option).add_argument(
        "--run-id", help="give a failed run's id to resume it"
    )
    add_command("upsert", upsert_command, _add_topic_options, _add_output_options)
    add_command("refresh", refresh_command, _add_topic_options, _add_rules_option)
    add_command(
        "rebuild",
        rebuild_command,
        _add_topic_options,
        _add_database_option,
        _add_rules_option,
    )
    add_command("update", update_command, _add_topic_options, _add_rules_option)
    add_command("record", record_command, _add_topic_options).add_argument(
        "--from-bronze", action="store_true"
    )
    as_of_parser = add_command("as-of", as_of_command, _add_output_options)
    as_of_parser.add_argument(
        "time",
        type=datetime.fromisoformat,
        help="such as 2024-07-01T00:00, in UTC unless it says",
    )
    add_command("backfill", backfill_command).add_argument(
        "months", type=_parse_month, nargs="+", metavar="YYYY-MM"
    )
    add_command(
        "stream",
        stream_command,
        _add_topic_options,
        _add_trigger_option,
        _add_rules_option,
    ).add_argument("job", choices=STREAMS)
    add_command("register", register_command, _add_database_option, _add_output_options)
    add_command("dashboard", dashboard_command, _add_output_options)
    add_command("report", report_command, _add_filter_options, _add_output_options)
    train_parser = add_command(
        "train", train_command, _add_model_option, _add_output_options
    )
    train_parser.add_argument("label", choices=TRAINERS)
    train_parser.add_argument("reviews", help="a Parquet table of verdicts")
    add_command("score", score_command, _add_model_option, _add_output_options)
    query_parser = add_command("query", query_command, _add_output_options)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    show_parser = add_command(
        "show", show_command, _add_table_option, _add_output_options
    )
    show_parser.add_argument("--version", type=int, help="an earlier version's number")
    add_command("compact", compact_command, _add_table_option)
    add_command("import", import_command, _add_table_option, _add_folder_options)
    add_command("export", export_command, _add_table_option, _add_folder_options)
    return parser


def _add_csv_options(parser: ArgumentParser) -> None:
    parser.add_argument("feed", choices=FEEDS)
    parser.add_argument("csv", help="a CSV file or a folder of them")


def _add_topic_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group()
    backend_group.add_argument(
        "--kafka", metavar="SERVERS", help="the bootstrap servers of a Kafka cluster"
    )
    backend_group.add_argument(
        "--topics",
        metavar="FOLDER",
        help="holds one folder per topic (default: <lake>/messages)",
    )
    parser.add_argument(
        "--kafka-partitions",
        type=int,
        help="partitions per topic; lets load-new skip what it has",
    )


def _add_trigger_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and end",
    )
    parser.add_argument(
        "--max-batch",
        type=int,
        metavar="N",
        help="at most N Kafka messages, or N files, at a time",
    )


def _add_rules_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--whole-words", action="store_true", help="match keywords as whole words only"
    )


def _add_database_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="dropped and created anew (default: %(default)s)",
    )


def _add_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument("--region", action="append")
    parser.add_argument("--category", action="append")
    parser.add_argument("--first-day", type=date.fromisoformat, metavar="YYYY-MM-DD")
    parser.add_argument("--last-day", type=date.fromisoformat, metavar="YYYY-MM-DD")


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to show (default: %(default)s)",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new Parquet folder instead",
    )


def _add_model_option(parser: ArgumentParser) -> None:
    parser.add_argument("--model", required=True, metavar="FOLDER")


def _add_table_option(parser: ArgumentParser) -> None:
    parser.add_argument("table", help="a name such as silver.sales")


def _add_folder_options(parser: ArgumentParser) -> None:
    parser.add_argument("path")
    parser.add_argument(
        "--format",
        default="parquet",
        help="parquet, orc, delta or another Spark data source",
    )


def _get_topic(
    lake: Lake, args: Namespace, feed: Feed, max_batch_size: int | None = None
) -> Topic:
    rate_limit_options = (
        {
            "maxOffsetsPerTrigger" if args.kafka else "maxFilesPerTrigger": str(
                max_batch_size
            )
        }
        if max_batch_size
        else {}
    )
    if args.kafka:
        return KafkaTopic(
            lake.spark,
            args.kafka,
            feed.topic,
            args.kafka_partitions,
            rate_limit_options,
        )
    return FolderTopic(
        lake.spark,
        f"{args.topics or lake.path('messages')}/{feed.topic}",
        rate_limit_options,
    )


def _read_unloaded_messages(lake: Lake, args: Namespace) -> dict[str, DataFrame]:
    return {
        name: _get_topic(lake, args, feed).read(load.get_committed_offsets(lake, feed))
        for name, feed in FEEDS.items()
    }


def _build_keyword_rules(args: Namespace) -> KeywordRules:
    return KeywordRules(whole_words=args.whole_words)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _parse_month(text: str) -> tuple[int, int]:
    first_day = date.fromisoformat(f"{text}-01")
    return first_day.year, first_day.month
