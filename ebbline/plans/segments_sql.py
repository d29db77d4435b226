"""DuckDB SQL equivalents of the product profile and segment lookup jobs."""

from ebbline.plans.inputs_sql import PROFILES

_ASSIGNED_POINTS = f"""{PROFILES},
points AS (
    SELECT stock_code, segment, z_qty AS x, z_price AS y
    FROM profiles JOIN product_segments USING (stock_code) WHERE segment <> -1
),
centres AS (SELECT segment, favg(x) AS cx, favg(y) AS cy FROM points GROUP BY segment)"""

PRODUCT_PROFILES = f"WITH {PROFILES} SELECT * FROM profiles"

SEGMENT_SUMMARY = f"""
WITH {PROFILES}
SELECT coalesce(segment, -1) AS segment, count(*) AS product_count,
       avg(total_quantity) AS mean_qty, max(total_quantity) AS max_qty,
       favg(avg_price) AS mean_price, max(avg_price) AS max_price
FROM profiles LEFT JOIN product_segments USING (stock_code) GROUP BY 1"""

SEGMENT_SILHOUETTE = f"""
WITH {_ASSIGNED_POINTS},
distances AS (
    SELECT p.stock_code, p.segment = q.segment AS is_own,
           favg(sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2))) AS distance
    FROM points p JOIN points q ON p.stock_code <> q.stock_code
    GROUP BY p.stock_code, p.segment, q.segment
),
scores AS (
    SELECT segment, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS s
    FROM points LEFT JOIN distances USING (stock_code) GROUP BY stock_code, segment
)
SELECT segment, count(*) AS products, favg(s) AS silhouette,
       (SELECT favg(s) FROM scores) AS overall_silhouette
FROM scores GROUP BY segment"""

SEGMENT_DAVIES_BOULDIN = f"""
WITH {_ASSIGNED_POINTS},
spreads AS (
    SELECT segment, cx, cy, count(*) AS products,
           favg(sqrt(pow(x - cx, 2) + pow(y - cy, 2))) AS spread
    FROM points JOIN centres USING (segment) GROUP BY ALL
),
worst AS (
    SELECT a.segment, b.segment AS worst_segment,
           coalesce((a.spread + b.spread)
                    / nullif(sqrt(pow(a.cx - b.cx, 2) + pow(a.cy - b.cy, 2)), 0), 0) AS worst_ratio
    FROM spreads a JOIN spreads b ON a.segment <> b.segment
    QUALIFY row_number() OVER (PARTITION BY a.segment ORDER BY worst_ratio DESC, b.segment) = 1
)
SELECT segment, products, spread, worst_segment, worst_ratio,
       avg(worst_ratio) OVER () AS davies_bouldin
FROM spreads LEFT JOIN worst USING (segment)"""

UPSERT_SEGMENT_LOOKUP = f"""
WITH {_ASSIGNED_POINTS},
nearest AS (
    SELECT stock_code, (
        SELECT segment FROM centres
        ORDER BY pow(z_qty - cx, 2) + pow(z_price - cy, 2), segment LIMIT 1
    ) AS new_segment
    FROM profiles WHERE stock_code IS NOT NULL AND EXISTS (FROM centres)
)
SELECT stock_code, listed.segment AS old_segment,
       coalesce(new_segment, listed.segment) AS segment,
       CASE WHEN listed.segment IS NULL THEN 'inserted'
            WHEN listed.segment <> new_segment THEN 'updated' ELSE 'unchanged' END AS change_type
FROM product_segments listed FULL JOIN nearest USING (stock_code)"""
