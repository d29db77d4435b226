"""Tests for workbook ingestion. The corrupt files used here are synthetic."""

import io
import random
from datetime import datetime

import pytest

from ebbline.plans import deliveries, ingestion
from ebbline.schemas import LINE_HEADERS
from ebbline.streaming.ingestion import WorkbookLoader
from tests.compare import assert_same_rows
from tests.shop import append_input_file, write_tables
from tests.spreadsheets import RawCell, make_workbook

HEADER = list(LINE_HEADERS)
EARLY = datetime(2024, 1, 31, 9, 5)
LATE = datetime(2024, 3, 10, 2, 30, 59)
MUG_ROW = ("1", " 10001\t", '<mug> & "cup"\r\n', 6, EARLY, 2.5, 7, "Émbrale")
LAMP_ROW = ("C2", "10002", None, -1, LATE, 3.0, None, "nan")
RICH_TEXT = RawCell(
    't="inlineStr"><is><r><t>a </t></r><r><t>b</t></r><rPh><t>x</t></rPh></is>'
)
FULL_WORKBOOK = make_workbook(
    {
        "Spring & summer": [HEADER, MUG_ROW, [], LAMP_ROW, MUG_ROW],
        "Reordered": [[None] * 22 + HEADER[::-1], [None] * 22 + list(LAMP_ROW[::-1])],
        "Odd cells": [
            [*HEADER, "Price"],
            [
                5001,
                1.2e21,
                RICH_TEXT,
                2.0,
                "2024-01-31 09:05:00",
                1e-3,
                2**53 + 1,
                "",
                99,
            ],
            [
                1.5,
                RawCell('t="b"><v>1</v>'),
                RawCell('t="e"><v>#N/A</v>'),
                1.5,
                1e12,
                "NaN",
                "7",
            ],
            [None, RawCell('s="1">'), ""],
        ],
        "Partial": [["Invoice", "quantity", "Note"], [None, None, "only a note"]],
        "Header only": [HEADER],
        "Blank": [],
    }
)
PARTLY_CORRUPT_WORKBOOK = make_workbook(
    {"Good": [HEADER, MUG_ROW], "Bad": [HEADER, [RawCell('t="s"><v>999</v>')]]}
)
UPLOADS = [
    (1, "a.xlsx", FULL_WORKBOOK),
    (2, "a.xlsx", make_workbook({"Mac": [HEADER, MUG_ROW]}, from_1904=True)),
    (3, "cut.xlsx", FULL_WORKBOOK[: len(FULL_WORKBOOK) // 2]),
    (4, "late.xlsx", PARTLY_CORRUPT_WORKBOOK),
    (5, "nothing.xlsx", b""),
    (6, "blank.xlsx", make_workbook({"Blank": []})),
]
EXPECTED_LINES = [
    (1, "Spring & summer", 2, *MUG_ROW),
    (1, "Spring & summer", 4, *LAMP_ROW),
    (1, "Spring & summer", 5, *MUG_ROW),
    (1, "Reordered", 2, *LAMP_ROW),
    (
        1,
        "Odd cells",
        2,
        "5001",
        "12" + "0" * 20,
        "a b",
        2,
        EARLY,
        0.001,
        2**53 + 1,
        None,
    ),
    (1, "Odd cells", 3, *[None] * 8),
    (1, "Partial", 2, *[None] * 8),
    (2, "Mac", 2, *MUG_ROW),
]


def test_header_is_read_from_first_row_only(spark, tmp_path):
    upload = (1, "shifted.xlsx", make_workbook({"Late": [[], HEADER, MUG_ROW]}))
    lines_df = ingestion.ingest_workbooks(
        spark, write_tables(tmp_path, workbooks=[upload])
    )
    assert_same_rows(lines_df, [(1, "Late", row_no, *[None] * 8) for row_no in (2, 3)])


def test_sheet_audit_reports_overlap_and_missing_headers(spark, tmp_path):
    expected = [
        (1, 1, "Spring & summer", "ok", 3, 0, 0),
        (1, 2, "Reordered", "ok", 1, 1, 0),
        (1, 3, "Odd cells", "ok", 2, 0, 0),
        (1, 4, "Partial", "incomplete", 1, 1, 7),
        (1, 5, "Header only", "empty", 0, 0, 0),
        (1, 6, "Blank", "empty", 0, 0, 8),
        (2, 1, "Mac", "ok", 1, 0, 0),
        *[
            (upload_id, 0, None, "unreadable", None, None, None)
            for upload_id in (3, 4, 5)
        ],
        (6, 1, "Blank", "empty", 0, 0, 8),
    ]
    data_dir = write_tables(tmp_path, workbooks=UPLOADS)
    assert_same_rows(ingestion.workbook_sheet_audit(spark, data_dir), expected)


def test_upload_stream_loads_each_file_exactly_once_across_restarts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", workbooks=UPLOADS[1:4])
    output_dir = str(tmp_path / "out")
    assert deliveries.stream_workbook_uploads(spark, data_dir, output_dir).count() == 3
    append_input_file(data_dir, "workbooks", UPLOADS[:1] + UPLOADS[4:])
    expected_upload_log = [
        (1, "a.xlsx", "loaded", 7, EARLY, LATE),
        (2, "a.xlsx", "loaded", 1, EARLY, EARLY),
        *[(*upload[:2], "unreadable", 0, None, None) for upload in UPLOADS[2:5]],
        (6, "blank.xlsx", "loaded", 0, None, None),
    ]
    assert_same_rows(
        deliveries.stream_workbook_uploads(spark, data_dir, output_dir),
        expected_upload_log,
    )
    assert_same_rows(WorkbookLoader(spark, output_dir).lines.read(), EXPECTED_LINES)
