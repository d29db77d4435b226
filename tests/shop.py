"""Input table builders for tests. All rows, clean or corrupted, are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbline.schemas import CUSTOMER_MATRIX_SCHEMA, INPUT_SCHEMAS

NAN = math.nan
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def append_input_file(
    data_dir: Path | str, table_name: str, rows: Sequence[Sequence]
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    columns = INPUT_SCHEMAS[table_name]
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir: Path | str, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_line(
    invoice="1",
    stock_code="10001",
    quantity=1,
    time="2011-01-01 12:00",
    price=1.0,
    customer=1,
    country="UK",
    description="mug",
    received="2012-01-01",
) -> tuple:
    """Build a raw invoice line, including its arrival timestamp."""
    invoice_ts = datetime.fromisoformat(time) if time else None
    received_ts = datetime.fromisoformat(received)
    return (
        invoice,
        stock_code,
        description,
        quantity,
        invoice_ts,
        price,
        customer,
        country,
        received_ts,
    )


# Twenty lines covering edge cases of the business rules. Their snapshot time is 2011-03-15 12:00.
EDGE_LINES = [
    make_line("1", "10001", 10, "2011-01-01 18:00", 2.0, 1),
    make_line("1", "10001", 10, "2011-01-01 18:00", 2.0, 1),
    make_line("2", " 10001 ", 5, "2011-03-13 18:00", 0.0, 1, "FR", None),
    make_line("3", "10001", 1, "2011-08-01 12:00", 4.0, 1),
    make_line("4", "10002", 4, "2011-02-01 12:00", 5.0, 2, "DE", "nan"),
    make_line("C5", "10002", -1, "2011-02-10 12:00", 5.0, 2, "DE"),
    make_line("C6", "10002", -1, "2011-04-01 12:00", 5.0, 2, "DE"),
    make_line("7", "10002", 1, "2011-08-20 12:01", 5.0, 2, "DE"),
    make_line("8", "10003", 100, "2011-03-15 12:00", 1.0, 3),
    make_line("9", "10003", 1, "2011-12-09 12:00", 1.0, 3),
    make_line("10", "10005", 2, "2011-01-10 12:00", 3.0, 4, None),
    make_line("C11", "10005", -2, "2011-01-11 12:00", 3.0, 4, None),
    make_line("C12", "10001", -1, "2011-01-05 12:00", 3.0, 5),
    make_line("13", "10004", 1, "2011-03-01 12:00", 8.0, 6),
    make_line("14", "10004", 1, "2011-08-22 12:00", 8.0, 6),
    make_line("15", "10001", 1, price=9.0, customer=None),
    make_line("16", "POST", 1, price=18.0),
    make_line("17", "10003", 50_001, customer=3),
    make_line("18", "10006", 1, price=0.0),
    make_line("19", "10002", 1, price=-5.0, customer=2),
]
EDGE_SEGMENTS = [("10001", 0), ("10002", 1), ("10003", 2), ("10004", 3)]


def _sample_with_anomalies(rng: random.Random, default, *anomalies, rate: float = 0.1):
    return rng.choice(anomalies) if rng.random() < rate else default


def make_messy_lines(num_invoices: int = 700, seed: int = 1) -> list[tuple]:
    """Generate lines with nulls, padding, duplicates, outliers, late data and a hot customer key."""
    rng, rows = random.Random(seed), []
    stock_codes = [
        None,
        "",
        "POST",
        " M ",
        "post",
        "1000",
        "10001\n",
        "\t10002\xa0",
        "10003a",
        "10003A",
    ]
    descriptions = [
        None,
        "",
        "nan",
        "NaN",
        "NAN",
        ' a "b",\\c\r\nd ',
        "\N{WRAPPED PRESENT}",
    ]
    for invoice_no in range(num_invoices):
        customer = _sample_with_anomalies(
            rng, 7 if invoice_no % 3 == 0 else rng.randrange(90), None, -1
        )
        invoice_ts = datetime(2023, 3, 1) + timedelta(hours=rng.randrange(17_500))
        for _ in range(rng.randrange(1, 6)):
            product = rng.randrange(40)
            quantity = rng.randrange(1, 5) * (1 + product % 4) ** 3
            price = round((1 + product % 5) ** 2 * rng.choice([0.37, 0.37, 0.41]), 2)
            jitter = timedelta(microseconds=rng.randrange(4_000_000_000))
            row = (
                _sample_with_anomalies(
                    rng, str(invoice_no), None, "", f"C{invoice_no}", "1"
                ),
                _sample_with_anomalies(
                    rng, str(10_000 + product), *stock_codes, rate=0.15
                ),
                _sample_with_anomalies(rng, f"item {product}", *descriptions),
                _sample_with_anomalies(
                    rng, quantity, *[-quantity] * 9, 0, None, 50_001, -50_001, rate=0.25
                ),
                _sample_with_anomalies(
                    rng, invoice_ts, None, invoice_ts + jitter, invoice_ts + jitter
                ),
                (
                    None
                    if product == 39
                    else _sample_with_anomalies(
                        rng, price, None, NAN, 0.0, -0.0, -price
                    )
                ),
                customer,
                _sample_with_anomalies(
                    rng, "Varnland", None, "", "varnland", "Émbrale", "A, B", rate=0.4
                ),
            )
            for _ in range(_sample_with_anomalies(rng, 1, 2, 3)):
                rows.append(
                    (
                        *row,
                        invoice_ts
                        + timedelta(
                            days=_sample_with_anomalies(rng, 1, 7, 8, 120, rate=0.3)
                        ),
                    )
                )
    return rows + [
        make_line(
            "9001", "10005", 1, "2023-03-12 02:30", 25_000.0, 3, received="2023-03-13"
        ),
        make_line(
            "9002",
            "10006",
            50_000,
            "2024-03-10 02:30",
            25_000.5,
            3,
            received="2024-03-11",
        ),
        make_line(
            "9003", "10007", -(2**63), "2024-03-10 02:30", 1.0, 3, received="2024-03-11"
        ),
    ]


def make_messy_customers(num_customers: int = 240, seed: int = 2) -> list[tuple]:
    """Generate customers with nulls, ties and constant features; recency and frequency drive churn."""
    rng, rows = random.Random(seed), []
    for i in range(num_customers):
        row = {
            column: (
                _sample_with_anomalies(rng, rng.randrange(6), None)
                if dtype == "bigint"
                else _sample_with_anomalies(
                    rng, rng.lognormvariate(0, 1.5), None, NAN, 0.0, -1.0, rate=0.3
                )
            )
            for column, dtype in CUSTOMER_MATRIX_SCHEMA.items()
        }
        recency = rng.randrange(401)
        frequency = rng.randrange(1, 30)
        odds = math.exp((recency - 200) / 100 - (frequency - 15) / 4)
        label = _sample_with_anomalies(
            rng, int(rng.random() < odds / (1 + odds)), None, None, 2
        )
        country = _sample_with_anomalies(
            rng, "Varnland", "varnland", 'A,\n"B"', "d'É", "", rate=0.5
        )
        row |= {"customer_id": 3 * i - 50, "recency": recency, "frequency": frequency}
        row |= {"country": "Nowhere" if label is None and i % 2 else country}
        row |= {"spend_cluster_2": 0.1, "spend_cluster_3": None, "is_churned": label}
        rows.append(tuple(row.values()))
    return rows


def make_messy_scores(num_customers: int = 150, seed: int = 3) -> list[tuple]:
    """Generate predictions with ties, duplicates, nulls, and low-scoring and single-class models."""
    rng, rows = random.Random(seed), []
    for customer in range(num_customers):
        risk = rng.random()
        label = _sample_with_anomalies(rng, int(rng.random() < risk), None, 7)
        model_scores = {
            "fine": risk,
            "twin": risk / 2,
            "coarse": round(risk, 1),
            "flat": 0.5,
        }
        model_scores |= {"lopsided": risk} if label == 1 else {}
        for model_name, probability in model_scores.items():
            logged_score = {0: NAN, 1: None, 2: 0.0, 3: -0.0}.get(
                customer % 30, probability
            )
            rows += [
                (customer, model_name, customer % 5, label, logged_score)
            ] * _sample_with_anomalies(rng, 1, 2)
    return rows


def make_messy_tables() -> dict[str, list[tuple]]:
    """Generate all input tables for the messy dataset, except the raw file inputs."""
    segments = [
        (str(10_000 + product), [0, 1, 2, 3, 7, -1][product % 6])
        for product in range(34)
    ]
    return {
        "invoice_lines": make_messy_lines(),
        "product_segments": [*segments, ("10003a", 9), ("", 0), ("99999", 4)],
        "customer_matrix": make_messy_customers(),
        "validation_scores": make_messy_scores(),
    }
