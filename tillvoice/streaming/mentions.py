"""Join the tweet stream to the order stream on the order IDs mentioned in tweets.

Either side may be arbitrarily late, so a stream-stream join could never evict state and would end up
holding every order line in its state store. Instead, both sides are stored as narrow tables partitioned by
week, and each micro-batch is joined only with the weeks it can match. Unlike stream-stream joins, these
batch joins also let adaptive query execution broadcast a side or split partitions skewed by a hot order ID.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillvoice.functions.lexicon import DEFAULT_KEYWORD_RULES, KeywordRules
from tillvoice.layers.bronze import decode
from tillvoice.layers.labels import with_labels
from tillvoice.layers.silver import is_valid_sale
from tillvoice.operators.time_windows import MICROSECOND
from tillvoice.reports.citations import citations
from tillvoice.schemas import POSITION_COLUMNS, SALES, TWEETS
from tillvoice.sources.lake import Lake, Table
from tillvoice.sources.scratch import materialised
from tillvoice.streaming.sinks import MicroBatch, start_foreach_batch

ORDER_MENTIONS_TABLE = "live.order_mentions"
MENTION_HISTORY_TABLE = "live.order_mention_history"

WEEK_MICROS = timedelta(days=7) // MICROSECOND


def stream_order_mentions(
    sales: DataFrame,
    tweets: DataFrame,
    lake: Lake,
    every: str | None = None,
    rules: KeywordRules = DEFAULT_KEYWORD_RULES,
) -> StreamingQuery:
    """Append a row for each tweet message that mentions the order of a sales message sent up to a week earlier."""
    history_table = Table(
        lake.spark, lake.path(MENTION_HISTORY_TABLE), partition_by=["week"]
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with materialised(batch_df, "mention-batch") as new_events_df:
            # Commit the pairs first, so a retry that has to recompute them never finds this batch in the history.
            batch.apply_once(
                lake.table(ORDER_MENTIONS_TABLE),
                _find_new_pairs(new_events_df, history_table),
            )
            batch.apply_once(history_table, new_events_df)

    return start_foreach_batch(
        _build_event_stream(sales, tweets, rules),
        lake,
        ORDER_MENTIONS_TABLE,
        process_batch,
        every,
    )


def _build_event_stream(
    sales: DataFrame, tweets: DataFrame, rules: KeywordRules
) -> DataFrame:
    """Union order lines and order mentions into one stream, with ``is_citation`` flagging the mentions."""
    common_columns = [
        *POSITION_COLUMNS,
        "order_id",
        F.unix_micros("kafka_timestamp").alias("micros"),
    ]
    order_lines_df = decode(sales, SALES, keep=POSITION_COLUMNS).filter(is_valid_sale())
    mentions_df = with_labels(
        citations(decode(tweets, TWEETS, keep=POSITION_COLUMNS)), rules
    )
    order_events_df = order_lines_df.select(
        *common_columns, F.lit(False).alias("is_citation"), "product_id", "sales"
    )
    mention_events_df = mentions_df.select(
        *common_columns,
        F.lit(True).alias("is_citation"),
        "tweet_id",
        "complaint_category",
    )
    events_df = order_events_df.unionByName(mention_events_df, allowMissingColumns=True)
    return events_df.withColumn("week", F.expr(f"micros div {WEEK_MICROS}"))


def _find_new_pairs(new_events_df: DataFrame, history_table: Table) -> DataFrame:
    snapshot = history_table.current()
    if not snapshot.number:
        return _pairs(new_events_df, new_events_df)
    weeks = {
        week + delta
        for (week,) in new_events_df.select("week").distinct().collect()
        for delta in (-1, 0, 1)
    }
    history_df = snapshot.read().filter(F.col("week").isin(*weeks))
    return _pairs(history_df, new_events_df).union(
        _pairs(new_events_df, history_df.unionByName(new_events_df))
    )


def _pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the mentions in ``left_df`` to the order lines in ``right_df`` sent up to a week earlier.

    A matching order message falls in the tweet's week or the previous one, so no other weeks are compared.
    """
    candidate_week = F.explode(F.array(F.col("week") - 1, "week"))
    mentions_df = (
        left_df.filter("is_citation").withColumn("week", candidate_week).alias("tweet")
    )
    order_lines_df = right_df.filter("NOT is_citation").alias("line")
    delay_micros = F.col("tweet.micros") - F.col("line.micros")
    return (
        mentions_df.join(order_lines_df, ["order_id", "week"])
        .filter(delay_micros.between(0, WEEK_MICROS))
        .select(
            F.col("tweet.msg_partition").alias("tweet_partition"),
            F.col("tweet.msg_offset").alias("tweet_offset"),
            F.col("line.msg_partition").alias("order_partition"),
            F.col("line.msg_offset").alias("order_offset"),
            "tweet.tweet_id",
            "order_id",
            "line.product_id",
            "line.sales",
            "tweet.complaint_category",
        )
    )
