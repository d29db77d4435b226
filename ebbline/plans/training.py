"""Jobs that fit, explain and apply a single churn model."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.functions.numbers import normalize_double
from ebbline.models import classifiers, explain, splitting
from ebbline.models.classifiers import (
    Candidate,
    fit_and_save,
    load_model,
    save_model,
    score,
)
from ebbline.models.drift import DriftBaseline
from ebbline.models.encoding import FeatureEncoder
from ebbline.models.tuning import Folds, tune
from ebbline.operators import cohorts
from ebbline.operators.customers import (
    FEATURE_INPUTS,
    Timeline,
    customer_dataset,
    with_spend_columns,
)
from ebbline.plans.inputs import customer_matrix, load_segmented_lines
from ebbline.schemas import CUSTOMER, LABEL, SEGMENT_LOOKUP_SCHEMA, STANDARD_SEGMENTS
from ebbline.session import run_in_parallel
from ebbline.sources.csv_files import write_ranking
from ebbline.sources.tables import create_literal_table, read_table, write_table
from ebbline.sources.workspace import output_folder, releases_scratch, scratch_scope

TOP_ACCOUNTS_PER_COUNTRY = 20
REASONS_PER_CUSTOMER = 3


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return splitting.stratified_split(customer_matrix(spark, data_dir))


def _filter_training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("split") == "train")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled customers into a 25% test set and five training folds, stratified by churn."""
    return _split(spark, data_dir).select(CUSTOMER, LABEL, "split", "fold")


@releases_scratch
def preprocessing_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit each numeric feature's imputation value, mean and scale. Writes them to ``scalings``."""
    out = output_folder(spark, out_dir, "preprocessing_stats")
    customers = cohorts.filter_labelled(customer_matrix(spark, data_dir))
    encoder = FeatureEncoder().fit(
        customers.select(*cohorts.columns_in_role(customers, "numeric"))
    )
    schema = {"feature": "string", "missing_count": "bigint"}
    schema |= dict.fromkeys(["fill_value", "mean", "scale"], "double")
    scaling_stats = create_literal_table(spark, encoder.scalings, schema)
    return write_table(scaling_stats.coalesce(1), f"{out}/scalings")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encoded features for all customers, using an encoder fitted on labelled rows."""
    customers = customer_matrix(spark, data_dir)
    return (
        FeatureEncoder()
        .fit(cohorts.filter_labelled(customers))
        .entries(customers, CUSTOMER)
    )


@releases_scratch
def logistic_odds_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by their effect on the odds of churn. Writes ``model`` and ``odds_ratios``."""
    out = output_folder(spark, out_dir, "logistic_odds_ratios")
    customers = customer_matrix(spark, data_dir)
    model = fit_and_save(customers, classifiers.PLAIN_LOGISTIC, f"{out}/model")
    return write_ranking(
        explain.odds_ratios(spark, model), "impact_rank", f"{out}/odds_ratios"
    )


def tune_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate the logistic model's regularization, keeping all out-of-fold predictions.

    Writes the best candidate, fitted on all training rows, to ``model``.
    """
    grid = classifiers.LOGISTIC_GRID
    tuning = tune(Folds.of(_filter_training_rows(_split(spark, data_dir))), grid)
    save_model(tuning.model, f"{output_folder(spark, out_dir, 'tune_logistic')}/model")
    cv_results = create_literal_table(
        spark,
        [(i, c.c, tuning.cv_auc[c], c == tuning.best) for i, c in enumerate(grid)],
        {"candidate": "int", "c": "double", "cv_auc": "double", "is_best": "boolean"},
    )
    return tuning.predictions.join(F.broadcast(cv_results), "candidate").select(
        "c", CUSTOMER, "fold", LABEL, "probability", "cv_auc", "is_best"
    )


def _fit_and_score_splits(
    spark: SparkSession, data_dir: str, candidate: Candidate, out: str
) -> DataFrame:
    """Fit and save a model on the training rows, then reload it to score both splits."""
    split_df = _split(spark, data_dir)
    fit_and_save(_filter_training_rows(split_df), candidate, f"{out}/model")
    scored = score(load_model(spark, f"{out}/model"), split_df)
    return scored.select(CUSTOMER, LABEL, "split", "probability", "prediction")


def forest_churn_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a random forest on the training rows and score labelled customers. Writes ``model``."""
    out = output_folder(spark, out_dir, "forest_churn_scores")
    return _fit_and_score_splits(spark, data_dir, classifiers.PLAIN_FOREST, out)


def boosted_churn_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit boosted trees on the training rows and score labelled customers. Writes ``model``."""
    out = output_folder(spark, out_dir, "boosted_churn_scores")
    return _fit_and_score_splits(spark, data_dir, classifiers.PLAIN_BOOSTED, out)


@releases_scratch
def boosted_feature_gains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank features by split gain. Writes ``model`` and ``feature_gains``."""
    out = output_folder(spark, out_dir, "boosted_feature_gains")
    train_df = _filter_training_rows(_split(spark, data_dir))
    model = fit_and_save(train_df, classifiers.PLAIN_BOOSTED, f"{out}/model")
    gains = explain.feature_gains(spark, model, f"{out}/model")
    return write_ranking(gains, "gain_rank", f"{out}/feature_gains")


def _build_current_features(
    spark: SparkSession, data_dir: str, lookup: DataFrame | None
) -> DataFrame:
    lines = load_segmented_lines(spark, data_dir, FEATURE_INPUTS, lookup)
    dataset = customer_dataset(lines, Timeline.of(lines).snapshot(0))
    return with_spend_columns(dataset, STANDARD_SEGMENTS)


@releases_scratch
def score_current_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
    lookup_path: str | None = None,
) -> DataFrame:
    """Score every customer on features built from all their lines to date. Writes ``scores``.

    Without ``model_path``, a logistic model is first fitted on the customer matrix and written to
    ``model``. A model that was trained on learned segments needs their ``lookup_path`` as well.
    """
    out = output_folder(spark, out_dir, "score_current_customers")
    lookup = (
        read_table(spark, lookup_path, SEGMENT_LOOKUP_SCHEMA) if lookup_path else None
    )

    def load_or_fit_model() -> PipelineModel:
        if model_path is None:
            matrix = customer_matrix(spark, data_dir)
            fit_and_save(matrix, classifiers.PLAIN_LOGISTIC, f"{out}/model")
        return load_model(spark, model_path or f"{out}/model")

    build_features = partial(_build_current_features, spark, data_dir, lookup)
    model, customers = run_in_parallel(spark, [load_or_fit_model, build_features])
    scored = score(model, customers.drop(LABEL)).select(
        CUSTOMER, "recency", "frequency", "lifetime_spend", "probability", "prediction"
    )
    return write_table(scored, f"{out}/scores")


def top_accounts_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 unlabelled accounts per country by expected spend lost to churn."""
    customers = customer_matrix(spark, data_dir)
    model = classifiers.fit_model(
        classifiers.training_set(customers), classifiers.PLAIN_LOGISTIC
    )
    accounts = customers.filter(
        F.col(LABEL).isNull() & (normalize_double(F.col("lifetime_spend")) > 0)
    )
    return cohorts.top_spend_at_risk(score(model, accounts), TOP_ACCOUNTS_PER_COUNTRY)


def churn_reasons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Return the three features that most raise each customer's score in a saved logistic model.

    Without ``model_path``, one is first fitted on the customer matrix and written to ``model``.
    """
    customers = customer_matrix(spark, data_dir)
    if model_path is None:
        model_path = f"{output_folder(spark, out_dir, 'churn_reasons')}/model"
        with scratch_scope(spark):
            fit_and_save(customers, classifiers.PLAIN_LOGISTIC, model_path)
    return explain.top_reasons(
        load_model(spark, model_path), customers, REASONS_PER_CUSTOMER
    )


@releases_scratch
def feature_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure feature drift between the training rows and current customers.

    Writes the training rows' bins and proportions to ``baseline``, and the result to ``drift``.
    """
    out = output_folder(spark, out_dir, "feature_drift")

    def fit_and_save_baseline() -> DriftBaseline:
        train_df = cohorts.filter_labelled(customer_matrix(spark, data_dir))
        DriftBaseline.fit(train_df).save(f"{out}/baseline")
        return DriftBaseline.load(spark, f"{out}/baseline")

    build_features = partial(_build_current_features, spark, data_dir, None)
    baseline, customers = run_in_parallel(
        spark, [fit_and_save_baseline, build_features]
    )
    return write_table(baseline.compare(customers), f"{out}/drift")
