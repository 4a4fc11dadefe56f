"""Tests for scan counts and edge-case rows in order line history updates. All orders are synthetic."""

import pytest

from tests.support import at, bronze_sales, order_line, rows_of, traffic
from tests.test_scans import NUM_ROWS, replicate_rows
from tillvoice.plans import history
from tillvoice.sources import merge


@pytest.mark.parametrize("broadcast_rows, scans", [(merge.BROADCAST_ROWS, 2), (0, 3)])
def test_incremental_history_limits_scans_and_matches_full_rebuild(
    spark, lake, monkeypatch, broadcast_rows, scans
):
    def make_line(order_id, product_id, day, sales=10.0):
        return order_line(
            order_id=order_id,
            product_id=product_id,
            kafka_timestamp=at(days=day),
            sales=sales,
        )

    monkeypatch.setattr(merge, "BROADCAST_ROWS", broadcast_rows)
    initial_rows = [
        make_line(None, None, 0),
        make_line(None, None, 0),
        make_line(None, None, 4),
        make_line("x", None, 0),
        make_line("", "", 0, None),
    ]
    late_row = make_line(None, None, 2, 7.0)
    tied_rows = [make_line("x", None, 0, 11.0), make_line("5", "P1", 0, 9.0)]
    update_df = bronze_sales(
        spark,
        late_row,
        *tied_rows,
        make_line(None, "x", 1),
        make_line("", "", 1),
        *[make_line("twice", "P1", 1)] * 2
    )
    initial_df = replicate_rows(bronze_sales(spark, order_line()), "order_id").union(
        bronze_sales(spark, *initial_rows)
    )
    bronze_df = lake.table("bronze.sales").overwrite(initial_df).read()

    with traffic(spark) as initial_metrics:
        history.update_sales_history(bronze_df, lake)
    with traffic(spark) as update_metrics:
        history.update_sales_history(update_df, lake)
    history.update_sales_history(bronze_sales(spark), lake)

    messages_df = history.deduplicate_messages(bronze_df.union(update_df))
    assert rows_of(lake.read(history.MESSAGES_TABLE)) == rows_of(messages_df)
    assert rows_of(lake.read(history.VERSIONS_TABLE)) == rows_of(
        history.build_line_versions(messages_df)
    )
    assert lake.table(history.VERSIONS_TABLE).current().number == 2
    assert (
        initial_metrics["read_rows"] // NUM_ROWS,
        update_metrics["read_rows"] // NUM_ROWS,
    ) == (4, scans)
