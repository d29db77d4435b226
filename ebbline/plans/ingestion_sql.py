"""DuckDB SQL equivalents of the CSV jobs."""

from ebbline.plans.inputs_sql import LINE_COLUMNS, SEGMENTED

_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_EXTRA_FIELD = '(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?'
_RECORD = f"^{','.join([_FIELD] * 8)}(?:,{_EXTRA_FIELD})*$"

INGEST_CSV_RECORDS = rf"""
WITH records AS (
    SELECT record_id, regexp_matches(raw_text, '{_RECORD}') AS is_whole,
           [{", ".join(f"regexp_extract(raw_text, '{_RECORD}', {n})" for n in range(1, 9))}] AS raw
    FROM csv_records WHERE line_no <> 1
),
unquoted AS (
    SELECT *,
           [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f
    FROM records
),
typed AS (
    SELECT record_id, is_whole, f[1] AS invoice, f[2] AS stock_code, f[3] AS description,
           try_cast(regexp_extract(f[4], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS quantity,
           try_strptime(regexp_extract(f[5], '^\d\d\d\d-\d\d-\d\d [0-2]\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S') AS invoice_ts,
           try_cast(regexp_extract(f[6], '^-?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS price,
           try_cast(regexp_extract(f[7], '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
           f[8] AS country,
           CASE WHEN NOT is_whole THEN 'malformed'
                WHEN f[4] <> 'NaN' AND quantity IS NULL OR f[5] IS NOT NULL AND invoice_ts IS NULL
                  OR f[6] <> 'NaN' AND price IS NULL OR f[7] <> 'NaN' AND customer_id IS NULL
                THEN 'bad_value' ELSE 'ok' END AS status
    FROM unquoted
)
SELECT record_id, status, {LINE_COLUMNS} FROM typed WHERE status = 'ok'
UNION ALL BY NAME
SELECT record_id, status FROM typed WHERE status <> 'ok'"""

EXPORT_TRANSACTIONS_CSV = f"""
WITH {SEGMENTED} SELECT {LINE_COLUMNS}, monetary_value, segment FROM segmented"""

LOAD_CUSTOMER_CSV = """
WITH layout AS (
    SELECT column_name, column_type, row_number() OVER ()::INT AS column_no
    FROM (DESCRIBE customer_matrix)
),
fields AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_matrix)
    UNPIVOT (field FOR column_name IN (COLUMNS(*)))
)
SELECT layout.column_name, column_no,
       CASE WHEN layout.column_name = 'customer_id' THEN 'id'
            WHEN layout.column_name = 'is_churned' THEN 'label'
            WHEN count(field) = count(try_cast(field AS DOUBLE)) THEN 'numeric'
            ELSE 'categorical' END AS column_role,
       count(field) AS filled_count,
       (SELECT count(*) FROM customer_matrix) - count(field) AS missing_count
FROM layout
LEFT JOIN fields ON fields.column_name = layout.column_name
                AND field <> if(column_type = 'DOUBLE', 'nan', '')
GROUP BY layout.column_name, column_no"""
