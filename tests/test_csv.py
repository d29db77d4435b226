"""Test CSV exports and record parsing. The malformed records are synthetic."""

from datetime import datetime

import pytest
from hypothesis import strategies as st
from ebbline.plans import ingestion, ingestion_sql
from tests.compare import assert_same_rows, run_sql
from tests.shop import write_tables

MIXED_SCHEMA = {
    "a": "string",
    "n": "bigint",
    "t": "timestamp_ntz",
    "x": "double",
    "z": "string",
}
TRICKY_CHARS = ' ,"\\\r\n\t#\0a\N{BYTE ORDER MARK}\N{WRAPPED PRESENT}'
TRICKY_TEXT = st.none() | st.text(TRICKY_CHARS)
MIXED_ROWS = st.tuples(
    TRICKY_TEXT,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.datetimes(),
    st.none() | st.floats(allow_nan=False),
    TRICKY_TEXT,
)


def test_ingestion_assigns_status_and_quarantines_invalid_records(spark, tmp_path):
    ts_text = "2024-01-31 09:05:00"
    invoice_ts = datetime(2024, 1, 31, 9, 5)
    long_text = 'a"\n,' * 20_000
    escaped_text = long_text.replace('"', '""')
    verbatim_row = ("1", " 2 ", 'a,"b"\\', -3, invoice_ts, 2.5, 7, "nan")
    valid = {
        f'1, 2 ,"a,""b""\\",-3.0,{ts_text},2.5,7.0,nan': verbatim_row,
        '"","",NaN,"NaN",,NaN,NaN,,"ninth"': (None, None, "NaN", *[None] * 5),
        '1,,,,,,,,"x"y,"a,b"c,d"': ("1", *[None] * 7),
        f',12" PLATE,"{escaped_text}",,,,,': (
            None,
            '12" PLATE',
            long_text,
            *[None] * 5,
        ),
    }
    invalid = {
        "": "malformed",
        f"1,2,a,3,{ts_text},2.5,7": "malformed",
        f'1,2,"a,3,{ts_text},2.5,7,UK': "malformed",
        f'1,2,a,3,{ts_text},2.5,7,UK,"ninth': "malformed",
        f'1,2,a,3,{ts_text},2.5,7,UK,"x"y,"tenth""': "malformed",
        f"1,2,a,two,{ts_text},2.5,7,UK": "bad_value",
        f'1,2,a,3,{ts_text},"2,5",7,UK': "bad_value",
        f"1,2,a,3,{ts_text},2.5,99999999999999999999,UK": "bad_value",
        "1,2,a,3,2023-02-29 09:05:00,2.5,7,UK": "bad_value",
        "1,2,a,3,NaN,2.5,7,UK": "bad_value",
        "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country": "bad_value",
    }
    records = [
        (n, "shop.csv", n, text)
        for n, text in enumerate(["header", *valid, *invalid], start=1)
    ]
    data_dir = write_tables(tmp_path / "data", csv_records=records)
    output_dir = str(tmp_path / "out")
    parsed = ingestion.ingest_csv_records(spark, data_dir, output_dir)
    expected = [
        (n, invalid.get(text, "ok"), *valid.get(text, [None] * 8))
        for n, _, _, text in records[1:]
    ]
    assert_same_rows(parsed, expected)
    assert_same_rows(parsed, run_sql(ingestion_sql.INGEST_CSV_RECORDS, data_dir))
    quarantined = [
        (*record, invalid[record[3]]) for record in records if record[3] in invalid
    ]
    assert_same_rows(spark.read.parquet(f"{output_dir}/quarantine"), quarantined)
    assert spark.read.parquet(f"{output_dir}/lines").count() == len(valid)
