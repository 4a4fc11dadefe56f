"""End-to-end CLI tests, from CSV ingestion to reports. All orders and tweets are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import bronze_tweets, create_df, rows_of, tweet
from tillvoice import cli
from tillvoice.layers import silver
from tillvoice.schemas import SALES, TWEET_REVIEWS_SCHEMA, TWEETS


def write_sales_csv(path, *order_lines):
    defaults = {
        "row_id": "1",
        "order_date": "5/3/2024",
        "city": "Köln",
        "region": "West",
        "category": "Furniture",
    }
    rows = [
        defaults | {"order_id": order_id, "sales": sales, "quantity": "1"}
        for order_id, sales in order_lines
    ]
    records = [
        SALES.csv_header,
        *([row.get(name, "") for name in SALES.csv_columns] for row in rows),
    ]
    path.write_text("\r\n".join(map(",".join, records)), encoding=SALES.csv_encoding)


@pytest.fixture
def delivery(tmp_path):
    for feed in ("sales", "tweets"):
        (tmp_path / feed).mkdir()
    write_sales_csv(
        tmp_path / "sales" / "march.csv", ("WB-2024-1", "12.5"), ("WB-2024-2", "$7")
    )
    tweet_records = [
        ",".join(TWEETS.csv_columns),
        '1,7,True,,"broken chair\nin WB-2024-1",,',
        "2,Care,False,,So sorry,,1",
    ]
    (tmp_path / "tweets" / "march.csv").write_text("\n".join(tweet_records))
    return tmp_path


@pytest.fixture
def run(spark, lake, capsys):
    def run_command(*args):
        cli.execute(
            spark, cli.build_parser().parse_args(["--lake", lake.root, *map(str, args)])
        )
        return capsys.readouterr().out

    return run_command


def test_run_command_ingests_files_and_registers_tables(spark, run, delivery):
    counts = json.loads(run("run", delivery, "--database", "whole_way"))
    assert json.loads(run("run", delivery, "--database", "whole_way")) == counts
    layers = ["files", "quarantine", "messages", "bronze", "silver"]
    assert [counts[f"{layer}.sales"] for layer in layers] == [2, 1, 1, 1, 1]
    assert rows_of(
        spark.table("whole_way.sales_vs_complaints"), "total_sales", "defect_complaints"
    ) == [(12.5, 1)]
    assert run("show", "quarantine.sales").count("$7") == 1


def test_individual_pipeline_and_maintenance_commands(spark, lake, run, delivery):
    assert (
        json.loads(
            run("publish", "sales", delivery / "sales", "--repair", "--single-line")
        )["sent"]
        == 2
    )
    run("publish", "tweets", delivery / "tweets")
    assert json.loads(run("load")) == {"sales": 2, "tweets": 1}
    assert (
        json.loads(run("build", "--whole-words"))["sales_vs_complaints"][0][
            "total_sales"
        ]
        == 19.5
    )
    assert "19.5" in run("register", "--database", "step_by_step")
    assert "heatmap" in run("dashboard")
    assert "Köln" in run("show", "silver.sales")
    assert "Furniture" in run("report", "--region", "West", "--first-day", "2024-03-05")
    assert "Furniture" not in run("report", "--last-day", "2024-03-04")
    assert "sales" not in run("quarantine")

    write_sales_csv(delivery / "late.csv", ("WB-2024-3", "1"))
    run("publish", "sales", delivery / "late.csv")
    assert "inserted" in run("upsert")
    assert "kept" not in run(
        "upsert"
    ), "a second upsert must start beyond the stored offsets"
    run("refresh")
    assert lake.table("silver.tweets").current().notes["offsets"]
    run("compact", "silver.sales")
    run("query", "order_totals", "--output", delivery / "totals")
    assert spark.read.parquet(str(delivery / "totals")).count() == 3

    run("backfill", "2024-03")
    run("export", "silver.sales", delivery / "copy")
    assert json.loads(run("import", "archive.sales", delivery / "copy")) == {"rows": 2}


def test_watch_incremental_load_and_stream_commands(lake, run, delivery):
    for feed in ("sales", "tweets", "sales"):
        run("watch", feed, delivery / feed)
    assert run("load-new") == run("load-new")
    assert lake.read("bronze.sales").count() == 1
    run("stream", "defect-alerts", "--whole-words")
    run("stream", "late-messages")
    assert "broken chair" in run("show", "live.defect_alerts")


def test_scheduled_updates_with_orc_and_as_of_queries(run, delivery):
    for feed in ("sales", "tweets"):
        run("watch", feed, delivery / feed, "--max-batch", 1)
    assert len(json.loads(run("--table-format", "orc", "update"))["changed"]) == 8
    assert json.loads(run("update")) == {"changed": []}
    table_location = json.loads(run("rebuild", "--database", "scheduled"))[
        "gold.tweets_detail"
    ]
    assert list(Path(table_location.removeprefix("file:")).glob("*.orc"))
    assert json.loads(run("update")) == {"changed": []}
    run("record")
    assert "Köln" in run("as-of", "2999-01-01") and "Köln" not in run(
        "as-of", "2000-01-01"
    )


def test_train_and_score_commands(spark, lake, run, tmp_path):
    texts = ["it wobbles a lot", "the van drove past", "this one wobbles too"]
    tweets_df = bronze_tweets(
        spark, *(tweet(tweet_id=str(i), text=text) for i, text in enumerate(texts))
    )
    lake.table("silver.tweets").overwrite(silver.clean_tweets(tweets_df))
    reviews = [
        {
            "review_id": i,
            "tweet_id": str(i),
            "judged_complaint": label,
            "holdout": i == 2,
        }
        for i, label in enumerate(
            ["Product Defect", "Shipping Issue", "Product Defect"]
        )
    ]
    create_df(spark, TWEET_REVIEWS_SCHEMA, reviews).write.parquet(
        str(tmp_path / "reviews")
    )

    run("train", "complaint", tmp_path / "reviews", "--model", tmp_path / "model")
    metrics = json.loads((tmp_path / "model" / "holdout.json").read_text())
    assert metrics == {
        "holdout_tweets": 1,
        "model_accuracy": 1.0,
        "keyword_accuracy": 0.0,
    }
    assert "|this one wobbles too|Product Defect|" in run(
        "score", "--model", tmp_path / "model"
    )


@pytest.mark.parametrize(
    "words", [["backfill", "March"], ["query", "unheard_of"], ["--conf", "x", "build"]]
)
def test_rejects_invalid_arguments(run, words):
    with pytest.raises(SystemExit):
        run(*words)
