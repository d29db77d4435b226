"""Small test corpora and related helpers. All texts are synthetic."""

import hashlib
import random

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.tables import create_literal_table

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "non breaking spaces \x1c stay \x85 inside",
    "İstanbul ΟΔΟΣ Straße é ǅ ﬁ",
    "😀 astral 𝒳 planes 😀😀 中文字符",
    "nul\x00byte and back\\slash",
    "line\nline\nline\r\n\n\nline",
    "x" * 5000,
]


def make_prose(seed: int, num_words: int = 120) -> str:
    """Generate random text with realistic word lengths, punctuation and skewed word frequencies."""
    rng = random.Random(seed)
    syllables = "ta re mi on lu sha ver in do ka pel us".split()
    parts = []
    for _ in range(num_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0])
    return "".join(parts).strip().capitalize()


def make_documents(
    spark: SparkSession, texts: list, sources: list | None = None
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = zip(range(len(texts)), texts, sources or ["web"] * len(texts), strict=True)
    return create_literal_table(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, duplicate rows and IDs, and columns that clash with internal names."""
    rows = [(i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(100 + i, make_prose(i), "web") for i in range(12)]
    rows += [
        rows[-1],
        rows[-1],
        (100, make_prose(50), None),
        (None, make_prose(51), "web"),
        (None,) * 3,
    ]
    column_names = "size key range block hub rank count label _key _range _size _plan _found _identity a.b"
    extra_columns = {name: "string" for name in column_names.split()}
    return create_literal_table(
        spark,
        [row + tuple(extra_columns) for row in rows],
        DOCUMENT_SCHEMA | extra_columns,
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, independent of the query plan."""
    return sorted(map(tuple, df.collect()), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native(df: DataFrame) -> None:
    """Assert that the physical plan has no Python, pandas or Arrow operators."""
    assert not [
        node for node in ("Python", "Pandas", "Arrow") if node in get_physical_plan(df)
    ]


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the UTF-8 encoded text."""
    return hashlib.sha256(text.encode()).hexdigest()
