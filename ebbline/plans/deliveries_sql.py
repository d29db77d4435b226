"""DuckDB reference queries for the incremental and streaming jobs, computed over the full input."""

from ebbline.plans.inputs_sql import (
    CLEANED,
    IS_ADMIN,
    IS_EXTREME,
    IS_STANDARD,
    LINE_COLUMNS,
    NORMALIZED,
    cleaning_ctes,
)

_DEDUPLICATED_LINES = f"""{NORMALIZED},
counted AS (
    SELECT {LINE_COLUMNS}, quantity * price AS monetary_value, min(received_ts) AS received_ts
    FROM known WHERE NOT {IS_ADMIN} AND price > 0 AND NOT {IS_EXTREME} GROUP BY ALL
)"""

MERGE_LINE_DELIVERIES = f"""
WITH per_quarter AS (
    SELECT {LINE_COLUMNS}, date_trunc('quarter', received_ts)::DATE AS quarter_start,
           count(*) AS copies
    FROM invoice_lines GROUP BY ALL
),
marked AS (
    SELECT *, quarter_start = min(quarter_start) OVER (PARTITION BY {LINE_COLUMNS}) AS is_new
    FROM per_quarter
)
SELECT quarter_start, sum(copies)::BIGINT AS delivered, count(*) FILTER (is_new) AS inserted,
       count(*) FILTER (NOT is_new) AS matched,
       (sum(inserted) OVER (ORDER BY quarter_start))::BIGINT AS stored_after
FROM marked GROUP BY quarter_start"""

UPSERT_CUSTOMER_SEGMENT_SPEND = f"""
WITH {_DEDUPLICATED_LINES}
SELECT customer_id, coalesce(segment, -1) AS segment, count(*) AS line_count,
       coalesce(fsum(monetary_value), 0) AS net_spend,
       max(invoice_ts) FILTER (quantity > 0) AS last_sale_ts,
       date_trunc('quarter', max(received_ts))::DATE AS updated_quarter
FROM counted LEFT JOIN product_segments USING (stock_code) GROUP BY 1, 2"""

REFRESH_CLEANED_TABLE = f"""
WITH {CLEANED},
newest_month AS (SELECT date_trunc('month', max(received_ts)) FROM invoice_lines),
{cleaning_ctes("earlier", "received_ts < (FROM newest_month)")},
compared AS (
    SELECT invoice, stock_code, description, quantity, invoice_ts, delivered_price, customer_id,
           country, max(price) FILTER (is_old) AS old_price,
           max(price) FILTER (NOT is_old) AS new_price
    FROM (SELECT *, true AS is_old FROM earlier UNION ALL SELECT *, false FROM cleaned)
    GROUP BY ALL
)
SELECT invoice, stock_code, description, quantity, invoice_ts, delivered_price AS price,
       customer_id, country,
       CASE WHEN old_price IS NULL THEN 'insert' WHEN new_price IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       old_price, new_price
FROM compared WHERE coalesce(abs(new_price - old_price) > 1e-9 * old_price, true)"""

STREAM_INGEST_LINES = f"""
WITH {CLEANED},
routed AS (
    SELECT *, CASE WHEN price < 0 OR {IS_EXTREME} THEN 'rejected'
                   WHEN price > 0 THEN 'ok' ELSE 'unpriced' END AS status
    FROM cleaned_distinct
)
SELECT {LINE_COLUMNS}, CASE WHEN status = 'ok' THEN quantity * price END AS monetary_value, status
FROM routed"""

STREAM_CUSTOMER_ACTIVITY = f"""
WITH {_DEDUPLICATED_LINES}
SELECT customer_id, min(invoice_ts) FILTER (quantity > 0) AS first_sale_ts,
       max(invoice_ts) FILTER (quantity > 0) AS last_sale_ts,
       count(DISTINCT invoice) FILTER (quantity > 0) AS frequency,
       count(DISTINCT invoice) FILTER (quantity < 0) AS return_frequency,
       coalesce(fsum(monetary_value), 0) AS lifetime_spend,
       coalesce(fsum(-monetary_value) FILTER (quantity < 0), 0) AS total_return_value
FROM counted GROUP BY customer_id"""

STREAM_PRODUCT_PROFILES = f"""
WITH {_DEDUPLICATED_LINES},
live AS (FROM counted QUALIFY sum(quantity) OVER (PARTITION BY customer_id, stock_code) > 0)
SELECT stock_code, sum(quantity)::BIGINT AS total_quantity, favg(price) AS avg_price,
       count(*) AS line_count, count(DISTINCT customer_id) AS buyers
FROM live GROUP BY stock_code"""

STREAM_DAILY_LEAKAGE = f"""
WITH {NORMALIZED},
dated AS (
    SELECT *, received_ts <= invoice_ts + INTERVAL 7 DAYS AS is_timely,
           CASE WHEN is_timely THEN quantity * price END AS value
    FROM known WHERE invoice_ts IS NOT NULL AND {IS_STANDARD}
)
SELECT invoice_ts::DATE AS invoice_date, count(*) FILTER (is_timely) AS timely_lines,
       count(*) FILTER (NOT is_timely) AS late_lines,
       abs(coalesce(fsum(value) FILTER (quantity > 0), 0)) AS gross_sales,
       abs(coalesce(fsum(value) FILTER (quantity < 0), 0)) AS returned_value,
       100 * returned_value / nullif(gross_sales, 0) AS leakage_pct
FROM dated GROUP BY 1"""

STREAM_LAPSE_ALERTS = f"""
WITH {_DEDUPLICATED_LINES},
purchases AS (
    SELECT DISTINCT customer_id, segment, invoice_ts AS last_sale_ts
    FROM counted JOIN product_segments USING (stock_code)
    WHERE quantity > 0 AND invoice_ts IS NOT NULL AND segment <> -1
)
SELECT *,
       last_sale_ts + to_days(CASE segment WHEN 0 THEN 139 WHEN 1 THEN 158 WHEN 2 THEN 269
                                           ELSE 160 END) AS lapsed_ts,
       lead(last_sale_ts) OVER (PARTITION BY customer_id, segment ORDER BY last_sale_ts)
           AS resumed_ts
FROM purchases
QUALIFY coalesce(resumed_ts, (SELECT max(invoice_ts) FROM counted)) > lapsed_ts"""
