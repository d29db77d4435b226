"""Corpus table access and shared helpers for the text operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.sources.tables import input_path

# Words are delimited by ASCII whitespace, matching the behaviour of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``pages`` or ``conversations``."""
    return spark.read.parquet(input_path(spark, data_dir, table_name))


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
