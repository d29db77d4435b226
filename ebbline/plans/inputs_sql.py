"""DuckDB common table expressions (CTEs) for input tables shared across jobs."""

LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_ts, price, customer_id, country"

# Administrative stock codes that do not represent products.
IS_ADMIN = """coalesce(stock_code IN (
    'POST', 'C2', 'M', 'BANK CHARGES', 'TEST001', 'TEST002', 'PADS', 'ADJUST', 'D', 'ADJUST2',
    'SP1002'), false)"""
IS_STANDARD = "coalesce(regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]*'), false)"
IS_EXTREME = "coalesce(price > 25000 OR quantity > 50000 OR quantity < -50000, false)"

NORMALIZED = r"""
normalized AS (
    SELECT * REPLACE (
        regexp_replace(stock_code, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stock_code,
        CASE WHEN description NOT IN ('NaN', 'nan') THEN description ELSE '' END AS description,
        CASE WHEN NOT isnan(price) THEN price END AS price)
    FROM invoice_lines
),
known AS (SELECT * FROM normalized WHERE customer_id IS NOT NULL)"""


def impute_prices_sql(table: str) -> str:
    """Build a query that imputes null and zero prices, keeping originals in ``delivered_price``."""
    return f"""
    SELECT line.* REPLACE (coalesce(nullif(line.price, 0), donor.price) AS price),
           line.price AS delivered_price
    FROM {table} line
    LEFT JOIN (
        SELECT stock_code, greatest(least(favg(price), max(price)), min(price)) AS price
        FROM {table} WHERE price > 0 GROUP BY stock_code
    ) donor ON line.stock_code IS NOT DISTINCT FROM donor.stock_code"""


def cleaning_ctes(name: str, condition: str = "true") -> str:
    """Build CTEs that clean the raw lines matching ``condition``. The final CTE is ``name``."""
    return f"""
{name}_distinct AS (
    SELECT DISTINCT {LINE_COLUMNS} FROM known WHERE NOT {IS_ADMIN} AND {condition}
),
{name}_imputed AS ({impute_prices_sql(f"{name}_distinct")}),
{name} AS (
    SELECT *, quantity * price AS monetary_value
    FROM {name}_imputed WHERE price > 0 AND NOT {IS_EXTREME}
)"""


CLEANED = f"{NORMALIZED},{cleaning_ctes('cleaned')}"

SEGMENTED = f"""{CLEANED},
segmented AS (
    SELECT cleaned.*, coalesce(segment, -1) AS segment
    FROM cleaned LEFT JOIN product_segments USING (stock_code)
)"""

STANDARD = f"""{NORMALIZED},
catalog_lines AS (SELECT {LINE_COLUMNS} FROM known WHERE {IS_STANDARD}),
standard AS (
    SELECT {LINE_COLUMNS}, quantity * price AS monetary_value
    FROM ({impute_prices_sql("catalog_lines")}) WHERE price IS NOT NULL
)"""

PROFILES = f"""{CLEANED},
kept AS (
    SELECT * FROM cleaned QUALIFY sum(quantity) OVER (PARTITION BY customer_id, stock_code) > 0
),
product_totals AS (
    SELECT stock_code, sum(quantity)::BIGINT AS total_quantity,
           greatest(least(favg(price), max(price)), min(price)) AS avg_price,
           fsum(monetary_value) AS total_monetary, count(*) AS line_count,
           ln(1 + total_quantity) AS log_qty, ln(1 + avg_price) AS log_price
    FROM kept GROUP BY stock_code
),
profiles AS (
    SELECT *,
           coalesce((log_qty - avg(log_qty) OVER ())
                    / nullif(stddev_pop(log_qty) OVER (), 0), 0) AS z_qty,
           coalesce((log_price - avg(log_price) OVER ())
                    / nullif(stddev_pop(log_price) OVER (), 0), 0) AS z_price
    FROM product_totals
)"""

LABELLED = """
labelled AS (SELECT * FROM customer_matrix WHERE is_churned IN (0, 1)),
cells AS (
    SELECT customer_id, is_churned, feature, CASE WHEN NOT isnan(cell) THEN cell END AS value
    FROM (
        SELECT customer_id, is_churned,
               COLUMNS(* EXCLUDE (customer_id, country, is_churned))::DOUBLE
        FROM customer_matrix
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (customer_id, is_churned))))
),
feature_values AS (SELECT * FROM cells WHERE is_churned IN (0, 1) AND value IS NOT NULL)"""
