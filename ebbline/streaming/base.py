"""Shared streaming components: file source, checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbline.schemas import INPUT_SCHEMAS, to_ddl
from ebbline.sources.tables import read_input
from ebbline.sources.workspace import materialized, scratch_scope


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Validate an input table's schema and read it as a stream that picks up new files."""
    read_input(spark, data_dir, table_name)
    # By default, a file that arrives with a modification time over a week old would be ignored.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table_name])).options(
        **options
    )
    # A glob pattern allows the path to be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


class TableStream(ABC):
    """Base class for streams that maintain tables in a directory and resume from its checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID. Writes are
    idempotent per batch ID, so no rows are lost or duplicated. All state is kept in the tables, and
    each batch reads only the part it affects; Spark's state store is not used.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark, self.folder = spark, base_dir

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's stateless, row-level transformations."""
        return source_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of prepared rows to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the stream's main table."""

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark), materialized(
            self.spark, batch_df
        ) as materialized_df:
            self.store(materialized_df, batch_id)

    def start(self, source_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the stream with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.prepare(source_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._hand_over)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.result()
