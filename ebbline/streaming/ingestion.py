"""Streaming ingestion of raw invoice lines and uploaded workbooks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators import cleaning
from ebbline.operators.archive import LineArchive
from ebbline.operators.joins import union_by_name
from ebbline.rules import DEFAULT_RULES, CleaningRules
from ebbline.schemas import CLEANED_LINE_SCHEMA, SHEET_LINE_SCHEMA
from ebbline.session import run_in_parallel
from ebbline.sources import workbooks
from ebbline.sources.stores import BatchTable
from ebbline.streaming.base import TableStream


class LineRouter(TableStream):
    """Deduplicates invoice lines and routes each to the 'ok', 'unpriced' or 'rejected' table."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        super().__init__(spark, base_dir)
        self.rules = rules
        self._seen = LineArchive(spark, f"{base_dir}/seen_lines")
        self.tables = {
            status: BatchTable(
                spark,
                f"{base_dir}/{status}",
                CLEANED_LINE_SCHEMA | {"status": "string"},
            )
            for status in ("ok", "unpriced", "rejected")
        }

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return cleaning.product_lines(source_df, self.rules)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status = (
            F.when((F.col("price") < 0) | cleaning.is_outlier(self.rules), "rejected")
            .when(cleaning.is_price_missing(), "unpriced")
            .otherwise("ok")
        )
        monetary_value = F.when(status == "ok", cleaning.line_value())
        new_lines_df = self._seen.first_arrivals(batch_id, batch_df)
        validated_df = new_lines_df.withColumns(
            {"monetary_value": monetary_value, "status": status}
        )
        append_actions = [
            partial(
                table.append, batch_id, validated_df.filter(F.col("status") == name)
            )
            for name, table in self.tables.items()
        ]
        run_in_parallel(self.spark, append_actions)

    def result(self) -> DataFrame:
        return union_by_name(table.read() for table in self.tables.values())


class WorkbookLoader(TableStream):
    """Appends each workbook's lines to the raw table and logs the upload in the register table."""

    REGISTER = {
        "workbook_id": "bigint",
        "file_name": "string",
        "status": "string",
        "line_count": "bigint",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
    }

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.lines = BatchTable(spark, f"{base_dir}/raw_lines", SHEET_LINE_SCHEMA)
        self.register = BatchTable(spark, f"{base_dir}/register", self.REGISTER)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return workbooks.unpack_workbooks(source_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        contents_df = workbooks.sound_contents(batch_df)
        self.lines.append(batch_id, workbooks.sheet_lines(contents_df))
        self.register.append(batch_id, workbooks.upload_register(contents_df))

    def result(self) -> DataFrame:
        return self.register.read()
