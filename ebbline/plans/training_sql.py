"""DuckDB SQL equivalents of the feature encoding jobs."""

from ebbline.plans.inputs_sql import LABELLED

_SCALING_STATS = f"""{LABELLED},
fills AS (
    SELECT column_name AS feature, coalesce(median(value), 0) AS fill_value
    FROM (DESCRIBE customer_matrix) LEFT JOIN feature_values ON feature = column_name
    WHERE column_name NOT IN ('customer_id', 'country', 'is_churned') GROUP BY column_name
),
filled AS (
    SELECT feature, value IS NULL AS was_missing, coalesce(value, fill_value) AS value
    FROM cells JOIN fills USING (feature) WHERE is_churned IN (0, 1)
),
scalings AS (
    SELECT feature, count(*) FILTER (was_missing) AS missing_count, fill_value,
           coalesce(favg(value), 0) AS mean,
           CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale
    FROM fills LEFT JOIN filled USING (feature) GROUP BY feature, fill_value
)"""

PREPROCESSING_STATS = f"WITH {_SCALING_STATS} SELECT * FROM scalings"

DESIGN_MATRIX = f"""
WITH {_SCALING_STATS}
SELECT customer_id, 'num__' || feature AS feature,
       (coalesce(value, fill_value) - mean) / scale AS value
FROM cells JOIN scalings USING (feature)
UNION ALL
SELECT customer_id, 'cat__country_' || country, 1
FROM customer_matrix WHERE country IN (SELECT country FROM labelled)"""
