"""Streaming inference on customer feature rows."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.models.classifiers import load_model, score
from ebbline.schemas import LABEL
from ebbline.sources.stores import BatchTable
from ebbline.streaming.base import TableStream


class CustomerScorer(TableStream):
    """Appends each incoming customer's churn probability, using a saved model without refitting."""

    COLUMNS = {"customer_id": "bigint", "probability": "double", "prediction": "int"}

    def __init__(self, spark: SparkSession, base_dir: str, model_path: str):
        super().__init__(spark, base_dir)
        self.model = load_model(spark, model_path)
        self.scores = BatchTable(spark, f"{base_dir}/scores", self.COLUMNS)

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return score(self.model, source_df.drop(LABEL)).select(*self.COLUMNS)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.scores.append(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.scores.read()
