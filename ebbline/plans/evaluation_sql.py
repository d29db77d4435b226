"""DuckDB reference queries for the model evaluation jobs."""

_SCORES = """
scores AS (
    SELECT DISTINCT * FROM validation_scores WHERE is_churned IN (0, 1) AND NOT isnan(probability)
)"""


def _auc_sql(group_cols: str) -> str:
    """Build a query for ROC AUC using the rank-sum formula, with average ranks for ties."""
    return f"""
SELECT {group_cols}, count(*) FILTER (is_churned = 1) AS churners,
       count(*) FILTER (is_churned = 0) AS stayers,
       (sum(mid_rank * is_churned) - churners * (churners + 1) / 2)
           / nullif(churners * stayers, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY probability)
              + (count(*) OVER (PARTITION BY {group_cols}, probability) - 1) / 2 AS mid_rank
    FROM scores
)
GROUP BY {group_cols}"""


ROC_POINTS = f"""
WITH {_SCORES},
steps AS (
    SELECT model_name, probability AS threshold, sum(is_churned) AS churners,
           sum(1 - is_churned) AS stayers
    FROM scores GROUP BY ALL
    UNION ALL SELECT DISTINCT model_name, NULL, 0, 0 FROM scores
)
SELECT model_name, row_number() OVER falling - 1 AS point_no, threshold,
       (sum(churners) OVER falling)::BIGINT AS true_positives,
       (sum(stayers) OVER falling)::BIGINT AS false_positives,
       true_positives / nullif(sum(churners) OVER (PARTITION BY model_name), 0) AS tpr,
       false_positives / nullif(sum(stayers) OVER (PARTITION BY model_name), 0) AS fpr
FROM steps WINDOW falling AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)"""

ROC_AUC = f"WITH {_SCORES} {_auc_sql('model_name')}"

CLASSIFICATION_REPORT = f"""
WITH {_SCORES},
classes AS (
    SELECT model_name, label, count(*) FILTER (is_churned = label) AS support,
           count(*) FILTER (is_churned = label AND predicted = label) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           avg((is_churned = predicted)::INT) AS accuracy
    FROM (SELECT *, (probability > 0.5)::INT AS predicted, unnest([0, 1]) AS label FROM scores)
    GROUP BY model_name, label
)
SELECT model_name, label::VARCHAR AS entry, p AS precision_score, r AS recall_score,
       f AS f1_score, support, accuracy
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model_name, accuracy
UNION ALL
SELECT model_name, 'weighted', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT, accuracy
FROM classes GROUP BY model_name, accuracy"""

SELECT_BEST_MODEL = f"""
WITH {_SCORES}
SELECT model_name, count(*) AS folds, favg(auc) AS mean_auc, stddev_pop(auc) AS std_auc,
       row_number() OVER (ORDER BY round(mean_auc, 12) DESC, model_name)::INT AS model_rank,
       model_rank = 1 AS is_best
FROM ({_auc_sql("model_name, fold")}) WHERE auc IS NOT NULL GROUP BY model_name"""

PROBABILITY_CALIBRATION = f"""
WITH {_SCORES},
bands AS (
    SELECT model_name, least(greatest(floor(10 * probability), 0), 9)::INT AS band,
           count(*) AS customers, sum(is_churned)::BIGINT AS churned,
           favg(probability) AS mean_probability, churned / customers AS churn_rate,
           fsum((probability - is_churned) ** 2) AS squares
    FROM scores GROUP BY model_name, band
)
SELECT * EXCLUDE (squares),
       sum(customers * abs(mean_probability - churn_rate)) OVER model / sum(customers) OVER model
           AS calibration_error,
       sum(squares) OVER model / sum(customers) OVER model AS brier_score
FROM bands WINDOW model AS (PARTITION BY model_name)"""


def _share_below_sql(score_col: str) -> str:
    """Build SQL for the fraction of opposite-class rows scored lower, using a midrank difference."""

    def midrank_sql(partition_cols: str) -> str:
        return f"""(rank() OVER (PARTITION BY {partition_cols} ORDER BY {score_col})
                    + count(*) OVER (PARTITION BY {partition_cols}, {score_col}) / 2)"""

    class_cols = "challenger, is_churned"
    other_class_count = f"count(*) OVER (PARTITION BY challenger) - count(*) OVER (PARTITION BY {class_cols})"
    return f"({midrank_sql('challenger')} - {midrank_sql(class_cols)}) / nullif({other_class_count}, 0)"


CHAMPION_CHALLENGER = f"""
WITH {_SCORES},
leader AS (
    SELECT model_name AS champion FROM scores WHERE is_churned = 1 GROUP BY model_name
    ORDER BY count(*) FILTER (probability > 0.5) / count(*) DESC, model_name LIMIT 1
),
contests AS (
    SELECT DISTINCT model_name AS challenger, champion
    FROM scores JOIN leader ON model_name <> champion
),
paired AS (
    SELECT challenger, a.is_churned, a.probability AS defended, b.probability AS rival
    FROM contests JOIN scores a ON a.model_name = champion
    JOIN scores b ON b.model_name = challenger AND b.customer_id = a.customer_id
                 AND b.is_churned = a.is_churned
),
gaps AS (
    SELECT *, (2 * is_churned - 1) * ({_share_below_sql("defended")} - {_share_below_sql("rival")}) AS gap
    FROM paired
)
SELECT challenger, champion,
       count(*) FILTER (is_churned = 1) AS churners, count(*) FILTER (is_churned = 0) AS stayers,
       count(*) FILTER (is_churned = 1 AND defended > 0.5 AND rival <= 0.5) AS champion_only,
       count(*) FILTER (is_churned = 1 AND rival > 0.5 AND defended <= 0.5) AS challenger_only,
       if(least(churners, stayers) > 1, favg(gap) FILTER (is_churned = 1), NULL) AS auc_gap,
       sqrt(var_samp(gap) FILTER (is_churned = 1) / churners
            + var_samp(gap) FILTER (is_churned = 0) / stayers) AS std_error
FROM contests LEFT JOIN gaps USING (challenger) GROUP BY challenger, champion"""
