"""Jobs that profile products, cluster them into segments and evaluate the current lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.errors import InsufficientData
from ebbline.models import cluster_quality
from ebbline.models.segmentation import (
    WIDE_SEARCH,
    ProductScaler,
    SegmentModel,
    as_points,
    refine_lookup,
    search_segments,
)
from ebbline.operators import cleaning, products
from ebbline.plans.inputs import (
    read_raw_lines,
    read_segment_lookup,
    materialize_product_profiles,
)
from ebbline.schemas import SEGMENT_LOOKUP_SCHEMA
from ebbline.session import run_in_parallel
from ebbline.sources.csv_files import write_csv
from ebbline.sources.metrics import measures, record_metrics
from ebbline.sources.stores import KeyedTable
from ebbline.sources.tables import write_table
from ebbline.sources.workspace import materialize, output_folder


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's volume, price, value and standardized clustering features."""
    profiles = materialize_product_profiles(spark, data_dir)
    if profiles.isEmpty():
        raise InsufficientData(
            "no product remains: no customer kept any cleaned purchase"
        )
    return ProductScaler.fit(profiles).transform(profiles)


def segment_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster products into segments, selecting the best-scoring k from 3 to 6.

    Writes ``segment_model``, ``lookup`` and ``metrics``. Segments are assigned by the reloaded
    model, so the saved model and lookup are always consistent.
    """
    out = output_folder(spark, out_dir, "segment_products")
    profiles = materialize_product_profiles(spark, data_dir)
    search = search_segments(profiles)
    search.model.save(spark, f"{out}/segment_model")
    segmented = SegmentModel.load(spark, f"{out}/segment_model").assign(profiles)
    write_table(segmented.select(*SEGMENT_LOOKUP_SCHEMA), f"{out}/lookup")
    record_metrics(spark, out, search.metrics("segment"))
    k = F.lit(search.best.spec.k).alias("k")
    return segmented.select("stock_code", "total_quantity", "avg_price", k, "segment")


def segment_count_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the centroids and scores of the clusterings for k from 3 to 6."""
    return (
        search_segments(materialize_product_profiles(spark, data_dir))
        .table(spark)
        .drop("init", "max_iter")
    )


def exploratory_segmentation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Segment catalog products with a 24-candidate grid search, keeping duplicates and returns.

    Writes ``segment_model``, ``lookup`` (CSV), ``segment_summary``, ``metrics``, and
    ``candidates``, in which the best parameters are flagged.
    """
    out = output_folder(spark, out_dir, "exploratory_segmentation")
    lines = cleaning.standard_lines(read_raw_lines(spark, data_dir)).filter(
        ~cleaning.is_outlier()
    )
    profiles = materialize(products.traded_profiles(lines))
    search = search_segments(profiles, WIDE_SEARCH)
    segmented = search.model.assign(profiles)
    write_tasks = [
        lambda: search.model.save(spark, f"{out}/segment_model"),
        lambda: write_csv(segmented.select(*SEGMENT_LOOKUP_SCHEMA), f"{out}/lookup"),
        lambda: write_table(
            products.summarize_segments(segmented), f"{out}/segment_summary"
        ),
        lambda: write_table(search.table(spark).coalesce(1), f"{out}/candidates"),
        lambda: record_metrics(spark, out, search.metrics("segment")),
    ]
    run_in_parallel(spark, write_tasks)
    aggregate_cols = [
        "total_quantity",
        "avg_price",
        "total_monetary",
        "transaction_count",
    ]
    return segmented.select("stock_code", *aggregate_cols, "segment")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product count, volume and price by segment, using the current lookup."""
    profiles = materialize_product_profiles(spark, data_dir)
    lookup = read_segment_lookup(spark, data_dir)
    return products.summarize_segments(products.attach_segments(profiles, lookup))


def _load_assigned_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load products with an assigned segment as one clustering, standardized over all products."""
    profiles = materialize_product_profiles(spark, data_dir)
    points = as_points(ProductScaler.fit(profiles).transform(profiles))
    assigned = products.filter_classified(
        products.attach_segments(points, read_segment_lookup(spark, data_dir))
    )
    return assigned.select(F.lit(0).alias("clustering"), "segment", "x", "y")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the current segments."""
    return cluster_quality.silhouettes(_load_assigned_points(spark, data_dir)).drop(
        "clustering"
    )


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate silhouette scores for the current segments in two passes over the products."""
    return cluster_quality.approx_silhouettes(
        _load_assigned_points(spark, data_dir)
    ).drop("clustering")


def segment_davies_bouldin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin index and each current segment's most similar segment."""
    return cluster_quality.davies_bouldin(_load_assigned_points(spark, data_dir)).drop(
        "clustering"
    )


def refine_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recluster with a warm start from the current lookup, preserving segment IDs and horizons.

    Writes ``segment_model``, and the number of iterations to ``metrics``.
    """
    out = output_folder(spark, out_dir, "refine_segments")
    refined = refine_lookup(
        materialize_product_profiles(spark, data_dir),
        read_segment_lookup(spark, data_dir),
    )
    refined.model.save(spark, f"{out}/segment_model")
    record_metrics(spark, out, measures("refine", iterations=refined.iterations))
    return refined.products


def upsert_segment_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign new and drifted products to the nearest existing segment, without reclustering.

    Writes ``segment_model``, and upserts only new or changed rows into ``lookup``, a persisted
    copy of the current lookup. Reruns are therefore idempotent.
    """
    out = output_folder(spark, out_dir, "upsert_segment_lookup")
    profiles = materialize_product_profiles(spark, data_dir)
    lookup = read_segment_lookup(spark, data_dir)
    model = SegmentModel.from_lookup(profiles, lookup)
    target_table = KeyedTable(
        spark, f"{out}/lookup", SEGMENT_LOOKUP_SCHEMA, ["stock_code"]
    )
    changes, *_ = run_in_parallel(
        spark,
        [
            lambda: materialize(
                products.diff_segment_lookup(lookup, model.assign(profiles))
            ),
            lambda: model.save(spark, f"{out}/segment_model"),
            lambda: target_table.upsert(0, lookup),
        ],
    )
    pending = changes.join(
        target_table.read(), list(SEGMENT_LOOKUP_SCHEMA), "left_anti"
    )
    if not pending.isEmpty():
        target_table.upsert(len(target_table.changes.batches()), pending)
    return changes
