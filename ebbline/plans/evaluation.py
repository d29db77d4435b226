"""Jobs that evaluate previously trained models on their logged validation predictions."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.models import evaluation
from ebbline.sources.tables import read_input

_MODEL_KEY = ["model_name"]


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.usable_scores(read_input(spark, data_dir, "validation_scores"))


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point on each model's ROC curve."""
    return evaluation.roc_points(_read_scores(spark, data_dir), _MODEL_KEY)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    return evaluation.roc_auc(_read_scores(spark, data_dir), _MODEL_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve with 101 points, regardless of input size."""
    return evaluation.approx_roc_curve(_read_scores(spark, data_dir), _MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall, F1 and accuracy at a threshold of 0.5."""
    return evaluation.classification_report(_read_scores(spark, data_dir), _MODEL_KEY)


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by their mean AUC over the validation folds."""
    return evaluation.rank_models(_read_scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed churn rates across ten probability bins."""
    return evaluation.calibration(_read_scores(spark, data_dir), _MODEL_KEY)


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each challenger differs significantly from the champion (highest recall)."""
    return evaluation.champion_challenger(_read_scores(spark, data_dir))
