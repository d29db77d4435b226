"""DuckDB reference queries for the customer and cadence jobs."""

from ebbline.plans.inputs_sql import CLEANED, LINE_COLUMNS, SEGMENTED, cleaning_ctes

# Churn horizon and typical purchase gap in days per segment. NULL covers customers with no segment.
_FIXED_POLICY = """
policy(segment, horizon, usual_gap) AS (
    VALUES (0, 139, 26.9), (1, 158, 32.0), (2, 269, 48.9), (NULL, 139, 32.0)
)"""

_GAPS = f"""{SEGMENTED},
sales AS (SELECT * FROM segmented WHERE quantity > 0 AND segment <> -1),
buyers AS (
    SELECT segment, customer_id, count(DISTINCT invoice) > 1 AS is_repeat FROM sales GROUP BY ALL
),
gaps AS (
    SELECT *,
           lag(invoice_ts) OVER (PARTITION BY segment, customer_id ORDER BY invoice_ts)
               AS previous_ts,
           (epoch_us(invoice_ts) - epoch_us(previous_ts)) / 1e6 / 86400 AS gap_days
    FROM (
        SELECT DISTINCT segment, customer_id, invoice_ts
        FROM sales JOIN buyers USING (segment, customer_id)
        WHERE is_repeat AND invoice_ts IS NOT NULL
    )
    QUALIFY previous_ts IS NOT NULL
),
cadence AS (
    SELECT segment, repeat_buyers, count(gap_days) AS gap_count,
           quantile_cont(gap_days, 0.5) AS p50, quantile_cont(gap_days, 0.9) AS p90,
           quantile_cont(gap_days, 0.95) AS p95
    FROM (SELECT segment, count(*) FILTER (is_repeat) AS repeat_buyers FROM buyers GROUP BY segment)
    LEFT JOIN gaps USING (segment) GROUP BY ALL
)"""


def _customer_feature_ctes(day_offsets_sql: str) -> str:
    """Build CTEs ending in ``customers``, with all features per snapshot. Requires a ``policy`` CTE."""
    return f"""
snapshots AS (
    SELECT (SELECT max(invoice_ts) FROM cleaned) - to_days(back::INT) AS snapshot_ts
    FROM ({day_offsets_sql}) days(back)
),
history AS (SELECT * FROM snapshots JOIN segmented ON invoice_ts <= snapshot_ts),
totals AS (
    SELECT snapshot_ts, customer_id,
           date_sub('day', max(invoice_ts) FILTER (quantity > 0), snapshot_ts) AS recency,
           date_sub('day', min(invoice_ts) FILTER (quantity > 0), snapshot_ts)
               AS customer_tenure_days,
           count(DISTINCT invoice) FILTER (quantity > 0) AS frequency,
           fsum(monetary_value) AS lifetime_spend,
           avg(quantity) AS avg_quantity_per_line,
           count(stock_code) AS total_line_items,
           coalesce(date_sub('day', max(invoice_ts) FILTER (quantity < 0), snapshot_ts), 270)
               AS return_recency,
           count(DISTINCT invoice) FILTER (quantity < 0) AS return_frequency,
           coalesce(fsum(-monetary_value) FILTER (quantity < 0), 0) AS total_return_value,
           coalesce(favg(-monetary_value) FILTER (quantity < 0), 0) AS avg_return_value,
           count(stock_code) FILTER (quantity < 0) AS total_return_line_items,
           coalesce(avg(-quantity) FILTER (quantity < 0), 0) AS avg_return_quantity_per_line,
           coalesce(fsum(monetary_value) FILTER (segment = -1), 0) AS spend_cluster_unclassified,
           coalesce(fsum(monetary_value) FILTER (segment = 0), 0) AS spend_cluster_0,
           coalesce(fsum(monetary_value) FILTER (segment = 1), 0) AS spend_cluster_1,
           coalesce(fsum(monetary_value) FILTER (segment = 2), 0) AS spend_cluster_2,
           coalesce(fsum(monetary_value) FILTER (segment = 3), 0) AS spend_cluster_3
    FROM history GROUP BY snapshot_ts, customer_id HAVING bool_or(quantity > 0)
),
countries AS (
    SELECT snapshot_ts, customer_id, first(country ORDER BY lines DESC, country) AS home
    FROM (
        SELECT snapshot_ts, customer_id, country, count(*) AS lines
        FROM history WHERE country IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
dominant AS (
    SELECT snapshot_ts, customer_id,
           first(segment ORDER BY round(coalesce(spend, 0), 6) DESC, segment) AS dominant_segment
    FROM totals
    JOIN (SELECT DISTINCT snapshot_ts, segment FROM history WHERE segment <> -1) USING (snapshot_ts)
    LEFT JOIN (
        SELECT snapshot_ts, customer_id, segment, fsum(monetary_value) AS spend
        FROM history GROUP BY ALL
    ) USING (snapshot_ts, customer_id, segment)
    GROUP BY ALL
),
described AS (
    SELECT totals.*, dominant_segment, coalesce(home, 'Unknown') AS country,
           coalesce(horizon, 160) AS horizon_days, coalesce(usual_gap, 32.0)::DOUBLE AS gap
    FROM totals
    LEFT JOIN countries USING (snapshot_ts, customer_id)
    LEFT JOIN dominant USING (snapshot_ts, customer_id)
    LEFT JOIN policy ON policy.segment IS NOT DISTINCT FROM dominant_segment
),
customers AS (
    SELECT *,
           lifetime_spend / nullif(frequency, 0) AS aov,
           frequency / greatest(customer_tenure_days, 1) AS purchase_velocity,
           total_return_value / greatest(lifetime_spend, 1) AS return_value_ratio,
           recency / gap AS cluster_median_delta,
           lifetime_spend / greatest(recency, 1) AS financial_momentum,
           frequency * customer_tenure_days AS lifespan_consistency,
           (NOT EXISTS (
               FROM cleaned later
               WHERE later.customer_id = described.customer_id AND later.quantity > 0
                 AND later.invoice_ts > snapshot_ts
                 AND later.invoice_ts <= snapshot_ts + to_days(horizon_days)
           ))::INT AS is_churned
    FROM described
)"""


_SNAPSHOT_CUSTOMERS = (
    f"{SEGMENTED},{_FIXED_POLICY},{_customer_feature_ctes('SELECT 269')}"
)

CUSTOMER_DATASET = f"""
WITH {_SNAPSHOT_CUSTOMERS}
SELECT customer_id, lifetime_spend, avg_quantity_per_line, total_line_items, country, recency,
       frequency, return_recency, return_frequency, total_return_value, avg_return_value,
       total_return_line_items, avg_return_quantity_per_line, customer_tenure_days, aov,
       purchase_velocity, return_value_ratio, spend_cluster_unclassified, spend_cluster_0,
       spend_cluster_1, spend_cluster_2, spend_cluster_3, cluster_median_delta, financial_momentum,
       lifespan_consistency, is_churned
FROM customers"""

CUSTOMER_PURCHASE_METRICS = f"""
WITH {_SNAPSHOT_CUSTOMERS}
SELECT customer_id, country, recency, frequency, customer_tenure_days, lifetime_spend,
       avg_quantity_per_line, total_line_items, aov, purchase_velocity, financial_momentum,
       lifespan_consistency
FROM customers"""

CUSTOMER_RETURN_METRICS = f"""
WITH {_SNAPSHOT_CUSTOMERS}
SELECT customer_id, return_recency, return_frequency, total_return_value, avg_return_value,
       total_return_line_items, avg_return_quantity_per_line, return_value_ratio
FROM customers"""

CHURN_LABELS = f"""
WITH {_SNAPSHOT_CUSTOMERS}
SELECT customer_id, dominant_segment, horizon_days, is_churned FROM customers"""

CHURN_BY_SEGMENT = f"""
WITH {_SNAPSHOT_CUSTOMERS},
prompt AS (
    SELECT DISTINCT customer_id, true AS is_prompt
    FROM snapshots
    JOIN cleaned ON invoice_ts > snapshot_ts AND invoice_ts <= snapshot_ts + INTERVAL 139 DAYS
    WHERE quantity > 0
)
SELECT dominant_segment, horizon_days, count(*) AS customers, sum(is_churned)::BIGINT AS churned,
       avg(is_churned) AS churn_rate,
       coalesce(fsum(lifetime_spend) FILTER (is_churned = 1), 0) AS churned_spend,
       count(*) FILTER (is_churned = 0 AND is_prompt IS NULL) AS resting
FROM customers LEFT JOIN prompt USING (customer_id) GROUP BY ALL"""

CUSTOMER_SILENCE_STATUS = f"""
WITH {SEGMENTED},{_FIXED_POLICY},{_customer_feature_ctes("SELECT 0")}
SELECT customer_id, dominant_segment, recency, cluster_median_delta,
       CASE WHEN recency > horizon_days THEN 'lapsed' WHEN recency > gap THEN 'overdue'
            ELSE 'active' END AS status
FROM customers"""

ROLLING_SNAPSHOT_LABELS = f"""
WITH {SEGMENTED},{_FIXED_POLICY},{_customer_feature_ctes("SELECT 269 + 30 * range FROM range(12)")}
SELECT snapshot_ts, customer_id, recency, frequency, lifetime_spend, dominant_segment, is_churned
FROM customers"""

LEAK_FREE_CUSTOMER_SPEND = f"""
WITH {CLEANED},
cut AS (SELECT max(invoice_ts) - INTERVAL 269 DAYS FROM cleaned),
{cleaning_ctes("early", "invoice_ts <= (FROM cut)")},
usual AS (
    SELECT customer_id, count(*) AS lines, fsum(monetary_value) AS spend
    FROM cleaned WHERE invoice_ts <= (FROM cut) GROUP BY customer_id
)
SELECT customer_id, count(*) AS line_count, fsum(monetary_value) AS lifetime_spend,
       coalesce(any_value(lines), 0) AS usual_line_count,
       coalesce(any_value(spend), 0) AS usual_spend
FROM early LEFT JOIN usual USING (customer_id)
GROUP BY customer_id HAVING bool_or(quantity > 0)"""

ROLLING_SPEND_TREND = f"""
WITH {CLEANED},
daily AS (
    SELECT customer_id, invoice_ts::DATE AS day, fsum(monetary_value) AS spend
    FROM cleaned WHERE invoice_ts IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT today.customer_id, today.day AS activity_date,
       fsum(past.spend) FILTER (today.day - past.day < 30) AS spend_30d,
       coalesce(fsum(past.spend) FILTER (today.day - past.day >= 30), 0) AS prior_spend_30d,
       CASE WHEN spend_30d - prior_spend_30d > 0.0001 THEN 'up'
            WHEN prior_spend_30d - spend_30d > 0.0001 THEN 'down' ELSE 'flat' END AS trend
FROM daily today
JOIN daily past ON past.customer_id = today.customer_id AND today.day - past.day BETWEEN 0 AND 59
GROUP BY 1, 2"""

REPEAT_BUYER_SALES = f"""
WITH {_GAPS}
SELECT {LINE_COLUMNS}, monetary_value, segment
FROM sales JOIN buyers USING (segment, customer_id) WHERE is_repeat"""

PURCHASE_GAPS = f"WITH {_GAPS} SELECT * FROM gaps"

PURCHASE_CADENCE = f"WITH {_GAPS} SELECT * FROM cadence"

CADENCE_DRIVEN_LABELS = f"""
WITH {_GAPS},
policy AS (
    SELECT segment, floor(p90)::INT AS horizon, p50 AS usual_gap FROM cadence WHERE gap_count > 0
),{_customer_feature_ctes("SELECT coalesce(max(horizon), 269) FROM policy")}
SELECT customer_id, snapshot_ts, dominant_segment, horizon_days, recency, cluster_median_delta,
       is_churned
FROM customers"""
