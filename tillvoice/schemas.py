"""Declared schemas of the two feeds, the message envelope and the gold tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Feed:
    """A source feed and its CSV, message and bronze schemas."""

    name: str
    topic: str
    data_source: str
    csv_columns: tuple[str, ...]
    csv_header: tuple[str, ...]
    csv_encoding: str
    message_schema: StructType

    @property
    def csv_schema(self) -> StructType:
        """All-string CSV schema, so that a malformed number rejects one row rather than the whole file."""
        return build_schema(**dict.fromkeys(self.csv_columns, STRING))

    @property
    def bronze_schema(self) -> StructType:
        metadata = build_schema(
            kafka_timestamp=TIMESTAMP, bronze_load_date=TIMESTAMP, data_source=STRING
        )
        return StructType([*self.message_schema, *metadata])

    def evolve(
        self, add: Mapping[str, DataType] | None = None, drop: Collection[str] = ()
    ) -> Feed:
        """Return a copy of this feed with fields added to or dropped from its message schema."""
        retained_fields = [
            field for field in self.message_schema if field.name not in drop
        ]
        return replace(
            self,
            message_schema=StructType([*retained_fields, *build_schema(**(add or {}))]),
        )


ORDER_FIELDS = {
    "row_id": LONG,
    "order_id": STRING,
    "order_date": STRING,
    "ship_date": STRING,
    "ship_mode": STRING,
    "customer_id": STRING,
    "customer_name": STRING,
    "segment": STRING,
    "country": STRING,
    "city": STRING,
    "state": STRING,
    "postal_code": STRING,
    "region": STRING,
    "product_id": STRING,
    "category": STRING,
    "sub_category": STRING,
    "product_name": STRING,
    "sales": DOUBLE,
    "quantity": INT,
    "discount": DOUBLE,
    "profit": DOUBLE,
}

TWEET_FIELDS = {
    "tweet_id": STRING,
    "author_id": STRING,
    "text": STRING,
    "response_tweet_id": STRING,
    "in_response_to_tweet_id": STRING,
    "created_at": STRING,
}

TWEET_EXPORT_SCHEMA = build_schema(
    tweet_id=LONG,
    author_id=STRING,
    inbound=BOOLEAN,
    created_at=STRING,
    text=STRING,
    response_tweet_id=STRING,
    in_response_to_tweet_id=LONG,
)


def _to_sales_header(field: str) -> str:
    """Convert a field name to its sales CSV header, e.g. 'Row ID', 'Ship Mode', 'Sub-Category'."""
    return field.title().replace("Sub_", "Sub-").replace("_Id", "_ID").replace("_", " ")


SALES = Feed(
    name="sales",
    topic="superstore-sales",
    data_source="kafka_superstore",
    csv_columns=tuple(ORDER_FIELDS),
    csv_header=tuple(map(_to_sales_header, ORDER_FIELDS)),
    csv_encoding="ISO-8859-1",
    message_schema=build_schema(**ORDER_FIELDS, ingestion_timestamp=STRING),
)

TWEETS = Feed(
    name="tweets",
    topic="customer-tweets",
    data_source="kafka_tweets",
    csv_columns=tuple(TWEET_EXPORT_SCHEMA.names),
    csv_header=tuple(TWEET_EXPORT_SCHEMA.names),
    csv_encoding="UTF-8",
    message_schema=build_schema(**TWEET_FIELDS, ingestion_timestamp=STRING),
)

FEEDS = {feed.name: feed for feed in (SALES, TWEETS)}

POSITION_COLUMNS = ("msg_partition", "msg_offset")

ENVELOPE_SCHEMA = build_schema(
    msg_offset=LONG,
    msg_partition=INT,
    topic=STRING,
    msg_key=BINARY,
    msg_value=BINARY,
    msg_timestamp=TIMESTAMP,
    timestamp_type=INT,
)

FILE_ARCHIVE_SCHEMA = build_schema(
    file_id=LONG, feed=STRING, file_name=STRING, arrived_at=TIMESTAMP, file_bytes=BINARY
)

KEYWORD_RULES_SCHEMA = build_schema(
    rule_id=LONG, rule_set=STRING, priority=INT, rule_label=STRING, keyword=STRING
)

TWEET_REVIEWS_SCHEMA = build_schema(
    review_id=LONG,
    tweet_id=STRING,
    reviewed_at=TIMESTAMP,
    judged_complaint=STRING,
    judged_product=STRING,
    judged_sentiment=STRING,
    holdout=BOOLEAN,
)

PARTITION_COLUMNS = {"silver.sales": ("order_year", "order_month")}

GOLD_SCHEMAS = {
    "product_complaints": build_schema(
        product_category=STRING,
        complaint_category=STRING,
        total_complaints=LONG,
        unique_customers=LONG,
    ),
    "regional_analysis": build_schema(
        region=STRING,
        category=STRING,
        total_sales=DOUBLE,
        total_profit=DOUBLE,
        total_orders=LONG,
        avg_profit_margin=DOUBLE,
        complaint_category=STRING,
        total_complaints=LONG,
        unique_complainers=LONG,
    ),
    "sales_vs_complaints": build_schema(
        category=STRING,
        total_sales=DOUBLE,
        total_profit=DOUBLE,
        order_count=LONG,
        avg_discount=DOUBLE,
        unique_customers=LONG,
        total_complaints=LONG,
        complaint_customers=LONG,
        negative_complaints=LONG,
        defect_complaints=LONG,
        complaint_rate=DOUBLE,
        profit_per_order=DOUBLE,
    ),
    "tweets_detail": build_schema(
        tweet_id=STRING,
        text=STRING,
        complaint_category=STRING,
        product_category=STRING,
        sentiment=STRING,
        created_at=STRING,
    ),
}
