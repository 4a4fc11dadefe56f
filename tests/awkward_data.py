"""Generate a small edge-case dataset with ties, nulls, near matches and malformed input.

All names, orders, tweets and corrupt messages are synthetic. Values are sampled from short lists to force
key collisions and exercise the tie-breaking rules.
"""

import csv
import io
import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillvoice.schemas import SALES, TWEETS
from tillvoice.sources.dataset import TABLES

ORDER_IDS = [*(f"WB-2024-{number}" for number in range(40)), "wb-2024-1", "", None]
PRODUCT_IDS = [*"ABCDEFG", "a", "é", "～", "😀", "", None]
ISO_DATES = [
    *(
        f"{year}-{month:02d}-15T00:00:00"
        for year in (2021, 2023, 2024)
        for month in (2, 3, 8, 9, 10, 12)
    ),
    *(
        "2024-02-29",
        "2024-08-14 23:59",
        "2024-11-01T",
        "2023-02-29",
        "2024-10-32",
        "2024-10-5",
        "2024-10-05x",
    ),
    *(
        " 2024-10-05",
        "2024-10-05\n",
        "2024",
        "1969-12-31",
        "1500-06-01",
        "9999-12-31",
        "05/10/2024",
        "nan",
        "",
        None,
    ),
]
SLASHED_DATES = [
    *(
        "8/3/2024",
        "08/08/2024",
        " 31/12/2023 ",
        "12/31/2023",
        "29/2/2024",
        "29/2/2023",
        "0/1/2024",
        "1/1/24",
    ),
    *(
        "1/1/20245",
        "1/1/1500",
        "2024-03-08",
        "٣/٣/2024",
        "\t1/1/2024",
        "1/1/2024\n",
        "  ",
        None,
    ),
]
TWEET_TIMESTAMPS = [
    *(
        f"Tue {month} {day:02d} 14:07:09 +0000 2024"
        for month in ("Feb", "Mar", "Aug")
        for day in (5, 12, 14, 15)
    ),
    *(
        "Sun Mar 05 00:07:09 +0530 2024",
        "Tue Mar 05 23:07:09 -0800 2024",
        "Tue Feb 30 14:07:09 +0000 2024",
    ),
    *(
        "Tue Mar 5 14:07:09 +0000 2024",
        "tue mar 05 14:07:09 +0000 2024",
        "Tue Mar 05 24:00:00 +0000 2024",
    ),
    *(
        "Tue Mar 05 14:07:60 +0000 2024",
        "Tue Mar 05 14:07:09 +0000 1850",
        "2024-03-05T14:07:09Z",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-03-05T14:07:09",
        "2024-03-05 14:07:09Z",
        " 2024-03-05 14:07:09",
    ),
    *(
        "2024-03-05 25:07:09",
        "2024-03-05 23:59:60",
        "1969-12-31 23:59:59",
        "1500-06-01 00:00:00",
        "junk",
        "",
        None,
    ),
]
PRODUCER_TIMESTAMPS = [
    *(
        "2024-10-07T23:59:58.123456",
        "2024-10-07T23:59:58.5",
        "2024-10-09T00:00:00",
        "2024-10-07T23:59:58.1234567",
    ),
    *(
        "2024-10-07T23:59:58.",
        "2024-10-07 23:59:58",
        "2024-02-30T00:00:00",
        "nan",
        None,
    ),
]
WORDS = [
    *(
        "late",
        "plate",
        "LATE",
        "late_",
        "late2",
        "élate",
        "𝐚late",
        "😀late",
        "ship",
        "broken",
        "damaged",
        "bad",
    ),
    *(
        "support",
        "refund",
        "good",
        "thank",
        "never",
        "chair",
        "tablet",
        "tech",
        "pen",
        "happened",
        "BROKEN",
    ),
    *(
        "CHAİR",
        "ΟΔΟΣ",
        "café",
        "日本語の",
        "@helper",
        "@ab",
        "a@bcd",
        "hello",
        "there",
        "stool",
        "100%",
        "c++",
    ),
    *(
        "new york",
        "WB-2024-1",
        "wb-2024-2,",
        "(WB-2024-3)",
        "XWB-2024-4",
        "WB-2024-999",
        "WB-2024-",
        "\n",
        "\r\n",
    ),
    *("", "\t", '"', "\\", ",", "NaN", '"sales": "', "]}", "nan"),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b" ",
        b"{}",
        b"[]",
        b"[{}]",
        b"null",
        b"42",
        b'"text"',
        b"{}{}",
        b"{},{}",
        b"{} x",
        b"not json",
    ),
    *(
        b'{"order_id": "WB-2024-1", "text": "cut',
        b"{'order_id': 'x'}",
        b'{"text": "caf\xe9 is far too late"}',
    ),
    *(
        b'{"Order_ID": "x", "TEXT": "x"}',
        b' {"coupon": {"sales": "5", "text": "x"}, "media": [1, {"a": null}]} \n',
    ),
]
WRONG_TYPE_VALUES = ["n/a", "5", "NaN", "", True, 2.5, 2**40, 2**70, [1], {"a": 1}]
KEYWORDS = [
    "stool",
    "Stool",
    "tool",
    "late",
    "plate",
    "100%",
    "c++",
    "_",
    "(",
    "😀",
    "new york",
    "İ",
    " ",
    "",
    None,
]


def write_empty_dataset(data_dir):
    for name in TABLES:
        _write_table(data_dir, name, [])


def write_edge_case_dataset(data_dir, seed=1):
    gen = RandomDataGenerator(seed)
    tables = {
        "csv_drops": [gen.csv_file(file_id) for file_id in range(24)],
        "order_export": gen.with_repeats([gen.export_line() for _ in range(300)]),
        "tweet_export": gen.with_repeats([gen.exported_tweet() for _ in range(400)]),
        "order_topic": gen.topic(
            gen.order_line, ["row_id", "sales", "quantity", "discount", "profit"]
        ),
        "tweet_topic": gen.topic(gen.tweet, ["tweet_id", "author_id"]),
        "landed_orders": gen.with_repeats(
            [gen.order_line() | gen.landing(SALES) for _ in range(900)]
        ),
        "landed_tweets": gen.with_repeats(
            [gen.tweet() | gen.landing(TWEETS) for _ in range(700)]
        ),
        "tweet_reviews": [gen.review(review_id) for review_id in range(300)],
        "keyword_rules": [gen.rule(index) for index in range(45)],
    }
    for name, rows in tables.items():
        _write_table(data_dir, name, rows)


def _write_table(data_dir, name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name])),
        f"{data_dir}/{name}.parquet",
    )


class RandomDataGenerator(Random):
    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def with_repeats(self, rows):
        return self.sample(rows + rows[::10], len(rows))

    def landing(self, feed):
        sent_at = datetime(2024, 10, 8, tzinfo=UTC) + timedelta(
            days=self.one_of(-7, 0), seconds=self.one_of(-1, 0)
        )
        return {
            "kafka_timestamp": sent_at,
            "bronze_load_date": sent_at,
            "data_source": feed.data_source,
        }

    def order_line(self):
        return dict.fromkeys(SALES.message_schema.names) | {
            "row_id": self.one_of(1, 2, 2**62, None),
            "order_id": self.choice(ORDER_IDS),
            "order_date": self.choice(ISO_DATES),
            "ship_date": self.choice(ISO_DATES),
            "ship_mode": self.one_of("Ground", "Overnight", None),
            "customer_id": self.one_of(
                "GUEST", f"C{self.randrange(30)}", "nan", "", None
            ),
            "customer_name": self.one_of(
                'Zoë "Z" Example', "Sample, A.", "two\nlines", "back\\", "  ", None
            ),
            "segment": self.one_of("Household", "Studio", None),
            "region": self.mostly(
                self.one_of("West", "East", "Central"), "West ", "", None
            ),
            "product_id": self.choice(PRODUCT_IDS),
            "category": self.mostly(
                self.one_of("Furniture", "Office Supplies"),
                "furniture",
                "Unknown",
                None,
            ),
            "sub_category": self.one_of("Chairs", "Paper", "chairs", None),
            "sales": self.mostly(
                self.randrange(1, 4000) / 4, 0.0, -0.0, -5.0, math.nan, math.inf, None
            ),
            "quantity": self.one_of(1, -1, 2**31 - 1, None),
            "discount": self.one_of(
                0.0, -0.0, -0.1, 0.2, 0.25, 0.4, 0.8, math.nan, math.inf, None
            ),
            "profit": self.mostly(
                self.randrange(-400, 300) / 4, 0.0, math.nan, -math.inf, None
            ),
            "ingestion_timestamp": self.choice(PRODUCER_TIMESTAMPS),
        }

    def export_line(self):
        int_cases = [
            " 7 ",
            "+7",
            "-7",
            "007",
            "2.5",
            "two",
            "٣",
            "\t7",
            "1e2",
            str(2**31),
            str(2**63),
            " ",
            None,
        ]
        float_cases = [
            "1.25e3",
            ".5",
            "5.",
            " -0.5 ",
            "NaN",
            "nan",
            "Infinity",
            "1e999",
            "1d",
            "$1",
            "20%",
            ".",
            " ",
            None,
        ]
        fields = {
            name: value
            for name, value in self.order_line().items()
            if name in SALES.csv_columns
        }
        return (
            fields
            | {name: self.choice(SLASHED_DATES) for name in ("order_date", "ship_date")}
            | {name: self.mostly("3", *int_cases) for name in ("row_id", "quantity")}
            | {
                name: self.mostly(str(self.randrange(400) / 4), *float_cases)
                for name in ("sales", "discount", "profit")
            }
        )

    def text(self):
        sentence = " ".join(self.choices(WORDS, k=self.randrange(2, 9)))
        return self.mostly(
            sentence,
            None,
            "",
            " " * 11,
            "😀" * 10,
            "😀" * 11,
            "x" * 5000 + " bad broken desk",
        )

    def tweet(self):
        return {
            "tweet_id": self.mostly(
                str(self.randrange(300)), "1", "01", "", "nan", None
            ),
            "author_id": self.one_of("7", str(self.randrange(12)), "", None),
            "text": self.text(),
            "response_tweet_id": self.one_of("1,2", None),
            "in_response_to_tweet_id": self.one_of("1.0", None),
            "created_at": self.choice(TWEET_TIMESTAMPS),
            "ingestion_timestamp": self.choice(PRODUCER_TIMESTAMPS),
        }

    def exported_tweet(self):
        tweet_id = self.randrange(-20, 300)
        return {
            "tweet_id": tweet_id,
            "author_id": self.one_of("7", "ExampleCare", "SampleHelp", "", None),
            "inbound": self.one_of(True, True, False, False, None),
            "created_at": self.choice(TWEET_TIMESTAMPS),
            "text": self.text(),
            "response_tweet_id": self.one_of("1,2", "", None),
            "in_response_to_tweet_id": self.mostly(
                tweet_id + self.randrange(-6, 3), 5, 2**62, None
            ),
        }

    def topic(self, record_factory, wrong_type_fields):
        def generate_payload():
            fields = record_factory() | self.mostly(
                {}, {"sales_channel": "web"}, {"coupon": {"code": "X"}}, {"a.b": False}
            )
            fields |= self.mostly(
                {}, {self.choice(wrong_type_fields): self.choice(WRONG_TYPE_VALUES)}
            )
            sampled_fields = self.sample(
                list(fields.items()), len(fields) - self.mostly(0, 1)
            )
            return self.mostly(
                json.dumps(
                    dict(sampled_fields), ensure_ascii=self.one_of(True, False)
                ).encode(),
                *MALFORMED_PAYLOADS,
            )

        def generate_timestamp():
            return datetime(2025, 2, 1, tzinfo=UTC) + timedelta(
                days=self.one_of(-7, 0),
                minutes=30 * self.randrange(-4, 9),
                milliseconds=self.one_of(0, 0, 1),
            )

        return [
            {
                "msg_offset": offset,
                "msg_partition": self.one_of(0, 0, 0, 2, 5),
                "topic": "test",
                "msg_value": generate_payload(),
                "msg_timestamp": generate_timestamp(),
                "timestamp_type": 0,
            }
            for offset in self.sample(range(10**6), 500)
        ]

    def csv_file(self, file_id):
        feed, record_factory = self.one_of(
            (SALES, self.export_line), (TWEETS, self.exported_tweet)
        )
        buffer = io.StringIO()
        quoting = self.one_of(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        writer = csv.writer(
            buffer, lineterminator=self.one_of("\n", "\r\n"), quoting=quoting
        )
        writer.writerow(feed.csv_columns)
        for _ in range(self.one_of(0, 1, 30, 30)):
            values = list(record_factory().values())
            writer.writerow(self.mostly(values, values[:-1], [*values, "extra"], []))
        text = self.mostly(buffer.getvalue(), buffer.getvalue().rstrip("\r\n"), "")
        encoding = "latin-1" if feed is SALES else self.one_of("utf-8", "utf-8-sig")
        return {
            "file_id": file_id,
            "feed": feed.name,
            "file_name": f"{file_id % 5}.csv",
            "arrived_at": datetime(2025, 1, self.randrange(1, 4), tzinfo=UTC),
            "file_bytes": text.encode(encoding, "replace"),
        }

    def review(self, review_id):
        return {
            "review_id": review_id,
            "tweet_id": str(self.randrange(320)),
            "reviewed_at": datetime(2025, 1, self.randrange(1, 29), tzinfo=UTC),
            "judged_complaint": self.one_of(
                "Shipping Issue", "Product Defect", "shipping issue", "", None
            ),
            "judged_product": self.one_of("Furniture", "Unknown", None),
            "judged_sentiment": self.one_of("Negative", "Neutral", "Positive", None),
            "holdout": self.one_of(True, False, False),
        }

    def rule(self, index):
        return {
            "rule_id": -index,
            "rule_set": self.one_of("issue", "sub_category", "region"),
            "priority": self.one_of(-1, 1, 1, 2),
            "rule_label": self.one_of("Chairs", "Paper", "West", "South"),
            "keyword": self.choice(KEYWORDS),
        }
