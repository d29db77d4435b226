"""Salting for heavily duplicated rows with the same id and text.

Sharding, mixing and scoring assign rows by a hash of id and text. Without a salt, a large group of
duplicates, such as an error page stored without an id, would share one task and one random draw.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.corpus import text_or_empty
from ebbline.operators.joins import broadcast_if_small, lookup_join
from ebbline.operators.ordering import running_totals
from ebbline.sources.workspace import materialize, materialized

# Ids with fewer rows than this, such as copies created by mixing, are not worth a shuffle.
SKEW_THRESHOLD = 16


def with_salt(docs: DataFrame, salt_col: str) -> DataFrame:
    """Add a salt column numbering duplicates from 1, for ids with at least `SKEW_THRESHOLD` rows.

    The salt is null for all other rows, so their hashes are unchanged. Only skewed rows are
    shuffled, and they are numbered in slices, so no task holds an entire duplicate group. The salt
    values assigned to a group do not depend on the input partitioning.
    """
    unsalted = docs.withColumn(salt_col, F.lit(None).cast("long"))
    skewed_ids = (
        docs.groupBy("doc_id")
        .count()
        .filter(F.col("count") >= SKEW_THRESHOLD)
        .select("doc_id")
    )
    if skewed_ids.count() == 0:
        return unsalted
    skewed_ids = broadcast_if_small(skewed_ids)
    skewed_rows = lookup_join(docs, skewed_ids, ["doc_id"], "left_semi").select(
        F.struct("*").alias("row"),
        F.xxhash64("doc_id", text_or_empty()).alias("crowd"),
        F.monotonically_increasing_id().alias("serial"),
        F.lit(1).alias("rows"),
    )
    # Materialize so the generated ids stay stable if a downstream task is retried.
    with materialized(docs.sparkSession, skewed_rows) as materialized_rows:
        numbered = running_totals(
            materialized_rows, ["crowd"], F.col("serial"), ["rows"]
        )
        salted = materialize(
            numbered.select("row.*", F.col("rows_through").alias(salt_col))
        )
    return lookup_join(unsalted, skewed_ids, ["doc_id"], "left_anti").union(salted)
