"""Incremental and streaming jobs end up the same however their input is cut or replayed."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from ebbline.operators.incremental import CleanedTable
from ebbline.plans import deliveries, deliveries_sql
from ebbline.plans.inputs import read_segment_lookup
from ebbline.plans.transactions_sql import CLEAN_TRANSACTIONS
from ebbline.streaming.base import stream_input
from ebbline.streaming.lapses import LapseAlerts
from ebbline.streaming.totals import DailyLeakage
from tests.compare import assert_same_rows, to_tuples, run_sql
from tests.shop import (
    EDGE_SEGMENTS,
    append_input_file,
    make_line,
    make_messy_tables,
    write_tables,
)

# For each stream, the commit that is made to fail once: the last one of its second batch.
STREAM_COMMIT_FILES = {
    "stream_ingest_lines": "unpriced/_commits/1.json",
    "stream_customer_activity": "customers/changes/_commits/1.json",
    "stream_product_profiles": "products/changes/_commits/1.json",
    "stream_daily_leakage": "days/changes/_commits/1.json",
    "stream_lapse_alerts": "alerts/changes/_commits/1.json",
}


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_an_alert_is_raised_closed_and_withdrawn(spark, tmp_path):
    data = write_tables(tmp_path / "data", product_segments=EDGE_SEGMENTS)
    stream = LapseAlerts(spark, str(tmp_path / "out"), read_segment_lookup(spark, data))

    def alerts_after(*lines) -> list[tuple]:
        append_input_file(data, "invoice_lines", lines)
        alerts = stream.catch_up(stream_input(spark, data, "invoice_lines")).collect()
        return [
            (str(a.last_sale_ts)[:10], a.resumed_ts and str(a.resumed_ts)[:10])
            for a in alerts
        ]

    on_the_horizon = make_line("2", "unlisted", time="2011-05-20", customer=2)
    past_the_horizon = make_line("3", "unlisted", time="2011-05-20 00:01", customer=2)
    assert alerts_after(make_line("1", time="2011-01-01"), on_the_horizon) == []
    assert alerts_after(past_the_horizon) == [("2011-01-01", None)]
    assert alerts_after(make_line("4", time="2011-07-01")) == [
        ("2011-01-01", "2011-07-01")
    ]
    assert alerts_after(make_line("5", time="2011-04-01")) == []


def test_a_product_leaves_with_its_last_buyer_and_comes_back_whole(spark, tmp_path):
    data = str(tmp_path / "data")
    out = str(tmp_path / "out")

    def profiles_after(*lines) -> list[tuple]:
        append_input_file(data, "invoice_lines", lines)
        return to_tuples(deliveries.stream_product_profiles(spark, data, out))

    assert profiles_after(make_line("1", quantity=2, price=1.0)) == [
        ("10001", 2, 1.0, 1, 1)
    ]
    assert profiles_after(make_line("C2", quantity=-2, price=2.0)) == []
    assert profiles_after(make_line("3", quantity=1, price=6.0)) == [
        ("10001", 1, 3.0, 3, 1)
    ]


def test_only_lines_over_a_week_late_are_set_aside(spark, tmp_path):
    rows = [
        make_line("1", received="2011-01-08 12:00"),
        make_line("2", received="2011-01-08 12:01"),
    ]
    data = write_tables(tmp_path / "data", invoice_lines=rows)
    out = str(tmp_path / "out")
    deliveries.stream_daily_leakage(spark, data, out)
    assert_same_rows(DailyLeakage(spark, out).late_lines.read(), rows[1:])


def test_a_file_that_keeps_an_old_modification_time_is_still_taken(spark, tmp_path):
    first, second = (make_line(invoice, received="2011-01-02") for invoice in "12")
    data = write_tables(tmp_path / "data", invoice_lines=[first])
    out = str(tmp_path / "out")
    deliveries.stream_daily_leakage(spark, data, out)
    append_input_file(data, "invoice_lines", [second])
    os.utime(f"{data}/invoice_lines.parquet/part-1.parquet", (10**9, 10**9))
    assert deliveries.stream_daily_leakage(spark, data, out).first().timely_lines == 2


QUARTERLY_LINES = [
    make_line("0", customer=None, received="2010-12-31"),
    make_line("1", received="2011-01-02"),
    make_line("2", time=None, received="2011-03-31 23:59"),
    make_line("1", received="2011-04-01"),
    make_line("3", time="2011-05-01", received="2011-05-02"),
    make_line("2", time=None, received="2011-07-01"),
    make_line("4", time="2010-12-01", received="2011-07-02"),
]


def test_a_changed_delivery_of_equal_size_is_merged_and_a_replay_is_not(
    spark, tmp_path
):
    first = [
        make_line("A", price=2.0),
        make_line("B", price=0.0, country=None, description="x"),
    ]
    second = [
        make_line("C", price=4.0),
        make_line("B", price=0.0, country="x", description=None),
    ]
    offers = [
        write_tables(tmp_path / f"data{number}", invoice_lines=rows)
        for number, rows in enumerate([first, second, second[::-1]])
    ]

    def run(job):
        out = tmp_path / job.__name__
        for data in offers[:2]:
            job(spark, data, str(out))
        merged = list_parquet_files(out)
        result = job(spark, offers[2], str(out))
        assert list_parquet_files(out) == merged
        return result

    names = (
        "merge_line_deliveries",
        "upsert_customer_segment_spend",
        "refresh_cleaned_table",
    )
    with ThreadPoolExecutor() as pool:
        ledger, spend, changes = pool.map(
            run, (getattr(deliveries, name) for name in names)
        )
    assert [row[1:] for row in to_tuples(ledger)] == [(2, 4, 0, 4)]
    assert to_tuples(spend.select("line_count", "net_spend")) == [(2, 6.0)]
    prices = [("A", 2.0), ("B", 3.0), ("B", 3.0), ("C", 4.0)]
    assert_same_rows(changes.select("invoice", "new_price"), prices)


def test_several_deliveries_in_one_month_equal_a_fresh_run(spark, tmp_path):
    def february(day: int, invoice: str, code: str, price: float) -> tuple:
        return make_line(invoice, code, price=price, received=f"2012-02-{day:02}")

    january = [make_line("lends", code, price=2.0) for code in ("10001", "10002")]
    january += [
        make_line("back", "10001", price=0.0),
        make_line("twice", "10002", price=0.0),
    ]
    nights = [
        [
            february(1, "up", "10001", 3.0),
            february(1, "more", "10002", 4.0),
            february(1, "brief", "10003", 0.0),
            february(1, "fair", "10003", 1.0),
        ],
        [
            february(2, "down", "10001", 1.0),
            february(2, "most", "10002", 9.0),
            february(2, "typo", "10003", 90_000.0),
        ],
    ]
    data = write_tables(tmp_path / "data", invoice_lines=january)
    out = str(tmp_path / "out")
    for night in nights:
        append_input_file(data, "invoice_lines", night)
        result = deliveries.refresh_cleaned_table(spark, data, out)
    inserted = {"up": 3.0, "more": 4.0, "fair": 1.0, "down": 1.0, "most": 9.0}
    expected = [(invoice, "insert", None, price) for invoice, price in inserted.items()]
    changes = result.select("invoice", "change_type", "old_price", "new_price")
    assert_same_rows(changes, [*expected, ("twice", "update", 2.0, 5.0)])

    overlooked_in_january = [
        make_line("more", "10002", price=4.0),
        make_line("found", "10001", price=8.0),
    ]
    append_input_file(data, "invoice_lines", overlooked_in_january)
    result = deliveries.refresh_cleaned_table(spark, data, out)
    assert_same_rows(result, run_sql(deliveries_sql.REFRESH_CLEANED_TABLE, data))
    assert_same_rows(CleanedTable(spark, out).read(), run_sql(CLEAN_TRANSACTIONS, data))


def test_streams_keep_no_lines_in_the_state_store(spark, tmp_path):
    data = write_tables(tmp_path / "data", invoice_lines=[make_line(), make_line()])
    assert (
        deliveries.stream_ingest_lines(spark, data, str(tmp_path / "out")).count() == 1
    )
    assert not (tmp_path / "out" / "checkpoint" / "state").exists()
