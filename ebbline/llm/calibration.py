"""Decision threshold tuning on labeled data."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_BINS = 2000


class ScoredThreshold(NamedTuple):
    """A decision threshold and its F-score on the labeled data."""

    f_score: float
    threshold: float


def _tune_threshold(
    bins: list[tuple[int, int, int]], beta: float, min_rows: int, min_precision: float
) -> ScoredThreshold | None:
    """Find the threshold with the best F-score from ``(bin index, positives, rows)`` tuples."""
    positives = sum(n_pos for _, n_pos, _ in bins)
    negatives = sum(n_rows for _, _, n_rows in bins) - positives
    if not (positives and negatives):
        return None
    bins_desc = sorted(bins, reverse=True)
    true_pos = 0
    predicted_pos = 0
    candidates = []
    for (index, n_pos, n_rows), (lower_index, _, _) in zip(
        bins_desc, [*bins_desc[1:], (-1, 0, 0)]
    ):
        true_pos = true_pos + n_pos
        predicted_pos = predicted_pos + n_rows
        true_neg = negatives - (predicted_pos - true_pos)
        if (
            min(true_pos, true_neg) >= min_rows
            and true_pos / predicted_pos >= min_precision
        ):
            f_score = true_pos / (beta**2 * positives + predicted_pos) * (1 + beta**2)
            candidates.append(
                ScoredThreshold(f_score, (index + lower_index + 1) / 2 / _NUM_BINS)
            )
    return max(candidates, default=None)


def tune_thresholds(
    scored_df: DataFrame, beta: float, min_rows: int = 0, min_precision: float = 0
) -> dict:
    """Return each ``group``'s best `ScoredThreshold` for predicting ``label`` from ``score``.

    Scores must be in [0, 1]. Maximizes the F-score, weighting recall ``beta`` times as much as
    precision, over thresholds that reach ``min_precision`` with at least ``min_rows`` true
    positives and ``min_rows`` true negatives. The threshold is placed midway to the next lower
    observed score. All rows are used, but only a histogram is collected to the driver. Groups
    that lack either class or have no qualifying threshold are omitted.
    """
    grouped = scored_df.groupBy("group", F.floor(F.col("score") * _NUM_BINS))
    histograms = defaultdict(list)
    for group, *bin_stats in grouped.agg(F.count_if("label"), F.count("*")).collect():
        histograms[group].append(tuple(bin_stats))
    thresholds = {
        group: _tune_threshold(bins, beta, min_rows, min_precision)
        for group, bins in histograms.items()
    }
    return {group: best for group, best in thresholds.items() if best is not None}


def find_best_thresholds(scored_df: DataFrame, beta: float) -> dict:
    """Return each group's threshold value from `tune_thresholds`, with no minimum support."""
    return {
        group: best.threshold
        for group, best in tune_thresholds(scored_df, beta).items()
    }
