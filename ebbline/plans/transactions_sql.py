"""DuckDB SQL reference queries for the cleaning jobs."""

from ebbline.plans.inputs_sql import (
    CLEANED,
    IS_ADMIN,
    IS_EXTREME,
    LINE_COLUMNS,
    STANDARD,
)

CLEAN_TRANSACTIONS = (
    f"WITH {CLEANED} SELECT {LINE_COLUMNS}, monetary_value FROM cleaned"
)

PREVIEW_TRANSACTIONS = f"""
WITH {CLEANED}
SELECT row_number() OVER (ORDER BY invoice_ts, invoice, stock_code, customer_id, quantity, price,
                                   description, country)::INT AS row_no,
       {LINE_COLUMNS}, monetary_value
FROM cleaned QUALIFY row_no <= 5"""

CLEANING_AUDIT = f"""
WITH {CLEANED},
outcomes AS (
    SELECT 'anonymous' AS outcome FROM normalized WHERE customer_id IS NULL
    UNION ALL SELECT 'admin_code' FROM known WHERE {IS_ADMIN}
    UNION ALL SELECT 'duplicate' FROM known WHERE NOT {IS_ADMIN}
              QUALIFY row_number() OVER (PARTITION BY {LINE_COLUMNS}) > 1
    UNION ALL SELECT CASE WHEN coalesce(price, 0) <= 0 THEN 'unpriced'
                          WHEN {IS_EXTREME} THEN 'extreme'
                          WHEN coalesce(delivered_price, 0) = 0 THEN 'kept_imputed'
                          ELSE 'kept' END
              FROM cleaned_imputed
)
SELECT name AS outcome, count(outcomes.outcome) AS line_count,
       line_count / nullif((SELECT count(*) FROM invoice_lines), 0) AS share
FROM unnest(['anonymous', 'admin_code', 'duplicate', 'unpriced', 'extreme', 'kept_imputed', 'kept'])
     names(name)
LEFT JOIN outcomes ON name = outcomes.outcome
GROUP BY name"""

EXTREME_LINES = f"""
WITH {CLEANED}
SELECT {LINE_COLUMNS}, quantity * price AS monetary_value, price > 25000 AS over_price,
       coalesce(quantity NOT BETWEEN -50000 AND 50000, false) AS over_quantity
FROM cleaned_imputed WHERE price > 0 AND {IS_EXTREME}"""

CLEAN_STANDARD_LINES = f"WITH {STANDARD} SELECT * FROM standard"

NET_RETURNED_PAIRS = f"""
WITH {CLEANED}
SELECT customer_id, stock_code, coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
       count(*) AS line_count, count(*) FILTER (quantity < 0) AS return_lines
FROM cleaned GROUP BY customer_id, stock_code HAVING net_quantity <= 0"""

KEPT_PURCHASE_LINES = f"""
WITH {CLEANED}
SELECT {LINE_COLUMNS}, monetary_value
FROM cleaned QUALIFY sum(quantity) OVER (PARTITION BY customer_id, stock_code) > 0"""
