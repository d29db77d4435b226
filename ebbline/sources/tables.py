"""Parquet I/O for validated inputs and job outputs, plus small tables of fitted values."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.schemas import INPUT_SCHEMAS, Columns, to_ddl, require_columns
from ebbline.sources.files import require_path


def input_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return ``<data_dir>/<table_name>.parquet``, which must be an existing file or directory."""
    return require_path(
        spark, f"{data_dir}/{table_name}.parquet", f"input table {table_name}"
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, validating it against its declared schema before scanning any rows."""
    df = spark.read.parquet(input_path(spark, data_dir, table_name))
    return require_columns(df, INPUT_SCHEMAS[table_name], table_name)


def read_table(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(to_ddl(schema)).parquet(require_path(spark, path, "table"))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Columns
) -> DataFrame:
    """Create a DataFrame that embeds a few rows, such as fitted values, in the query plan."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
