"""DuckDB SQL equivalents of the exploratory reports."""

from ebbline.plans.inputs_sql import (
    IS_ADMIN,
    IS_STANDARD,
    LABELLED,
    NORMALIZED,
    PROFILES,
    STANDARD,
)

_SIZES = f"""{STANDARD},
sizes AS (
    SELECT if(quantity > 0, 'sale', 'return') AS side, abs(quantity::DOUBLE) AS quantity,
           if(quantity > 0, monetary_value, abs(monetary_value)) AS monetary_value
    FROM standard WHERE quantity <> 0
)"""

_PRODUCT_VALUES = f"""{PROFILES},
product_values AS (
    FROM (SELECT COLUMNS('^(total_quantity|avg_price|log_qty|log_price)$')::DOUBLE FROM profiles)
    UNPIVOT (value FOR measure IN (COLUMNS(*)))
)"""


def _box_stats_sql(table: str, group_by: str) -> str:
    return f"""
SELECT {group_by}, count(*) AS n, q1, median, q3,
       least(min(value) FILTER (inside), q1) AS whisker_low,
       greatest(max(value) FILTER (inside), q3) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM {table}
    JOIN (
        SELECT {group_by}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
               quantile_cont(value, 0.75) AS q3
        FROM {table} GROUP BY {group_by}
    ) USING ({group_by})
)
GROUP BY {group_by}, q1, median, q3"""


def _histograms_sql(table: str, group_by: str, bins_expr: str, count_alias: str) -> str:
    return f"""
ranges AS (
    SELECT measure, {bins_expr} AS bins, if(min(value) = max(value), 0.5, 0) AS pad,
           min(value) - pad AS low, max(value) + pad AS high
    FROM {table} GROUP BY measure
),
filled AS (
    SELECT {group_by}, least(floor(bins * (value - low) / (high - low)), bins - 1) AS bin_no,
           count(*) AS n
    FROM {table} JOIN ranges USING (measure) GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(bins)) AS bin_no
    FROM (SELECT DISTINCT {group_by}, low, high, bins FROM {table} JOIN ranges USING (measure))
)
SELECT {group_by}, grid.bin_no::INT AS bin_no, low + (high - low) * grid.bin_no / bins AS low_edge,
       low + (high - low) * (grid.bin_no + 1) / bins AS high_edge, coalesce(n, 0) AS {count_alias}
FROM grid LEFT JOIN filled USING ({group_by}, bin_no)"""


def _densities_sql(table: str, group_by: str, pad_bandwidths: int) -> str:
    return f"""
curves AS (
    SELECT {group_by}, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth,
           min(value) - {pad_bandwidths} * bandwidth AS low, max(value) + {pad_bandwidths} * bandwidth AS high
    FROM {table} GROUP BY {group_by} HAVING min(value) < max(value)
),
grid AS (
    SELECT *, low + (high - low) / 199 * point_no AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM curves)
),
heights AS (
    SELECT {group_by}, point_no, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2)) / sqrt(2 * pi()) AS height
    FROM grid JOIN {table} USING ({group_by}) GROUP BY ALL
)
SELECT {group_by}, point_no, x, bandwidth, if(height < 1e-12, 0, height / bandwidth) AS density
FROM heights"""


NULL_PROFILE = """
WITH filled AS (
    SELECT count(COLUMNS(* EXCLUDE (price, received_ts))),
           count(*) FILTER (NOT isnan(price)) AS price
    FROM invoice_lines
)
SELECT column_name,
       CASE WHEN column_name IN ('quantity', 'customer_id') THEN 'bigint'
            WHEN column_name = 'invoice_ts' THEN 'timestamp_ntz'
            WHEN column_name = 'price' THEN 'double' ELSE 'string' END AS data_type,
       (SELECT count(*) FROM invoice_lines) - filled_count AS null_count, filled_count
FROM filled UNPIVOT (filled_count FOR column_name IN (COLUMNS(*)))"""

DUPLICATE_REPORT = """
SELECT *, count(*) AS copies, count(*) - 1 AS surplus
FROM (
    SELECT * EXCLUDE (received_ts) REPLACE (
        CASE WHEN description NOT IN ('NaN', 'nan') THEN description ELSE '' END AS description,
        CASE WHEN NOT isnan(price) THEN price END AS price)
    FROM invoice_lines WHERE customer_id IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 1"""

DESCRIBE_LINES = f"""
WITH {NORMALIZED},
scoped AS (
    SELECT 'all' AS scope, quantity::DOUBLE AS quantity, price FROM known
    UNION ALL SELECT 'returns', quantity, price FROM known WHERE quantity < 0 AND {IS_STANDARD}
    UNION ALL VALUES ('all', NULL, NULL), ('returns', NULL, NULL)
)
SELECT scope, measure, count(value) AS n, favg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM scoped UNPIVOT INCLUDE NULLS (value FOR measure IN (quantity, price))
GROUP BY scope, measure"""

NONSTANDARD_CODES = f"""
WITH {NORMALIZED}
SELECT stock_code, count(*) AS line_count, {IS_ADMIN} AS is_admin
FROM known WHERE NOT {IS_STANDARD} GROUP BY stock_code"""

RETURN_LEAKAGE = f"""
WITH {NORMALIZED}
SELECT count(*) FILTER (quantity < 0) AS return_lines,
       abs(coalesce(fsum(quantity * price) FILTER (quantity < 0), 0)) AS returned_value,
       abs(coalesce(fsum(quantity * price) FILTER (quantity > 0), 0)) AS gross_sales,
       100 * returned_value / nullif(gross_sales, 0) AS leakage_pct
FROM known WHERE {IS_STANDARD}"""

LINE_VALUE_PERCENTILES = f"""
WITH {STANDARD}
SELECT unnest([2500, 5000, 7500, 9000, 9500, 9900, 9950, 9990, 9995]) AS basis_points,
       unnest(quantile_cont(
           monetary_value, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.995, 0.999, 0.9995])) AS line_value,
       count(*) AS n
FROM standard WHERE quantity >= 0"""

LINE_BOX_STATS = f"""
WITH {_SIZES},
size_values AS (
    FROM (FROM sizes WHERE monetary_value > 0)
    UNPIVOT (value FOR measure IN (quantity, monetary_value))
)
{_box_stats_sql("size_values", "side, measure")}"""

OUTLIER_FENCES = f"""
WITH {_SIZES},
sorted AS (
    SELECT side, list_sort(list(quantity)) AS q, list_sort(list(monetary_value)) AS v,
           (count(*) - 1) * 9995 // 10000 + 1 AS below, least(below + 1, count(*)) AS above,
           (count(*) - 1) * 9995 % 10000 / 10000 AS fraction
    FROM sizes GROUP BY side
),
fences AS (
    SELECT side, q[below] + (q[above] - q[below]) * fraction AS quantity_fence,
           v[below] + (v[above] - v[below]) * fraction AS value_fence
    FROM sorted
)
SELECT side, count(*) AS line_count, quantity_fence, value_fence,
       count(*) FILTER (quantity > quantity_fence OR monetary_value > value_fence) AS lines_beyond
FROM sizes JOIN fences USING (side) GROUP BY ALL"""

PRODUCT_HISTOGRAMS = f"""
WITH {_PRODUCT_VALUES},
{_histograms_sql("product_values", "measure", "if(starts_with(measure, 'log'), 30, 50)", "products")}"""

PRODUCT_DENSITIES = (
    f"WITH {_PRODUCT_VALUES}, {_densities_sql('product_values', 'measure', 0)}"
)

CLASS_BALANCE = f"""
WITH {LABELLED},
sizes AS (
    SELECT is_churned, count(*) AS customers, sum(count(*)) OVER () AS n FROM labelled GROUP BY 1
)
SELECT is_churned, customers, 100 * customers / n AS share_pct,
       n / (2 * customers) AS balanced_weight,
       if(is_churned = 1, (n - customers) / customers, 1) AS boosting_weight
FROM sizes"""

RECENCY_HISTOGRAM = f"""
WITH {LABELLED},
recencies AS (SELECT *, feature AS measure FROM feature_values WHERE feature = 'recency'),
{_histograms_sql("recencies", "is_churned", "40", "customers")}"""

MEDIANS_BY_LABEL = f"""
WITH {LABELLED}
SELECT is_churned,
       median(value) FILTER (feature = 'recency') AS recency,
       median(value) FILTER (feature = 'frequency') AS frequency,
       median(value) FILTER (feature = 'lifetime_spend') AS lifetime_spend,
       median(value) FILTER (feature = 'aov') AS aov,
       median(value) FILTER (feature = 'customer_tenure_days') AS customer_tenure_days
FROM cells WHERE is_churned IN (0, 1) GROUP BY is_churned"""

FEATURE_BOX_STATS = f"""
WITH {LABELLED},
plotted AS (
    FROM feature_values
    WHERE feature IN ('frequency', 'lifetime_spend', 'cluster_median_delta', 'financial_momentum',
                      'lifespan_consistency')
)
{_box_stats_sql("plotted", "feature, is_churned")}"""

FEATURE_DENSITIES = f"""
WITH {LABELLED},
plotted AS (FROM feature_values WHERE feature IN ('customer_tenure_days', 'aov')),
{_densities_sql("plotted", "feature, is_churned", 3)}"""

FEATURE_CORRELATIONS = f"""
WITH {LABELLED},
names AS (
    SELECT column_name AS feature FROM (DESCRIBE customer_matrix)
    WHERE starts_with(column_name, 'spend_cluster_') OR column_name IN (
        'recency', 'frequency', 'lifetime_spend', 'total_line_items', 'aov',
        'customer_tenure_days', 'purchase_velocity', 'return_frequency', 'return_value_ratio',
        'cluster_median_delta', 'financial_momentum', 'lifespan_consistency', 'is_churned')
),
present AS (
    SELECT customer_id, feature, value FROM cells JOIN names USING (feature) WHERE value IS NOT NULL
    UNION ALL
    SELECT customer_id, 'is_churned', is_churned FROM customer_matrix WHERE is_churned IS NOT NULL
),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                THEN corr(a.value, b.value) END AS r
    FROM present a JOIN present b ON a.customer_id = b.customer_id AND a.feature < b.feature
    GROUP BY 1, 2
)
SELECT a.feature AS feature_a, b.feature AS feature_b, coalesce(n, 0) AS n, r
FROM names a JOIN names b ON a.feature < b.feature
LEFT JOIN measured ON feature_a = a.feature AND feature_b = b.feature"""

RETURN_FRICTION_CHURN = f"""
WITH {LABELLED}
SELECT if(return_frequency IS NULL, -1,
          least(greatest(return_frequency, 0), 3))::INT AS frequency_band,
       if(coalesce(isnan(return_value_ratio), true), -1,
          least(greatest(floor(10 * return_value_ratio), 0), 10))::INT AS ratio_band,
       count(*) AS customers, sum(is_churned)::BIGINT AS churned, avg(is_churned) AS churn_rate,
       avg(is_churned) / nullif((SELECT avg(is_churned) FROM labelled), 0) AS lift
FROM labelled GROUP BY 1, 2"""

REPORTS = {
    "null_profile": NULL_PROFILE,
    "duplicate_report": DUPLICATE_REPORT,
    "describe_lines": DESCRIBE_LINES,
    "nonstandard_codes": NONSTANDARD_CODES,
    "return_leakage": RETURN_LEAKAGE,
    "line_value_percentiles": LINE_VALUE_PERCENTILES,
    "line_box_stats": LINE_BOX_STATS,
    "outlier_fences": OUTLIER_FENCES,
    "product_histograms": PRODUCT_HISTOGRAMS,
    "product_densities": PRODUCT_DENSITIES,
    "class_balance": CLASS_BALANCE,
    "recency_histogram": RECENCY_HISTOGRAM,
    "medians_by_label": MEDIANS_BY_LABEL,
    "feature_box_stats": FEATURE_BOX_STATS,
    "feature_densities": FEATURE_DENSITIES,
    "feature_correlations": FEATURE_CORRELATIONS,
}

EXPLORATORY_REPORT = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({query})"
    for name, query in REPORTS.items()
)


def _axis_bins_sql(axis: str) -> str:
    """Build SQL expressions for a shared axis range's start and span, and each point's bin."""
    low = f"min({axis}) OVER axes"
    high = f"max({axis}) OVER axes"
    return f"""if({high} - {low} <= 1e-9, 0.5, 0) AS {axis}_pad, {low} - {axis}_pad AS {axis}_start,
           {high} + {axis}_pad - {axis}_start AS {axis}_span,
           least(floor(50 * ({axis} - {axis}_start) / {axis}_span + 1e-9), 49)::INT AS {axis}_bin"""


SCATTER_GRIDS = f"""
WITH plotted AS (
    FROM (
        WITH {STANDARD}
        SELECT 'lines' AS chart, if(quantity > 0, 'sale', 'return') AS series, series AS panel,
               abs(quantity::DOUBLE) AS x,
               if(quantity > 0, monetary_value, abs(monetary_value)) AS y
        FROM standard WHERE quantity <> 0
    )
    UNION ALL
    FROM (
        WITH {PROFILES}
        SELECT 'products', coalesce(segment, -1)::VARCHAR, '', log10(total_quantity),
               log10(avg_price)
        FROM product_totals LEFT JOIN product_segments USING (stock_code)
    )
),
placed AS (
    SELECT chart, series, {_axis_bins_sql("x")}, {_axis_bins_sql("y")}
    FROM plotted WINDOW axes AS (PARTITION BY chart, panel)
)
SELECT chart, series, x_bin, y_bin,
       x_start + x_span * x_bin / 50 AS x_low, x_start + x_span * (x_bin + 1) / 50 AS x_high,
       y_start + y_span * y_bin / 50 AS y_low, y_start + y_span * (y_bin + 1) / 50 AS y_high,
       count(*) AS points
FROM placed GROUP BY ALL"""
