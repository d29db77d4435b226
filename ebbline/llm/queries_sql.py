"""DuckDB reference SQL for the exactly specified columns of selected corpus queries."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Water-filling allocation: weights are scaled by the highest level any set of capped sources allows.
SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER fuller - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER fuller - weight)) AS level
    FROM sources WINDOW fuller AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

# Bitwise CRC-32 of the id as a string; 3988292384 is the reflected CRC-32 polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[(ascii(c) >> i) & 1 FOR i IN range(8)]
                             FOR c IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)))"""

WORD_MODEL_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS}, '')) AS token
    FROM (
        SELECT doc_id, {_ID_CRC32} % 10 = 0 AS held_out,
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       fsum(log10(coalesce(seen, 0) + 0.1))
           - n_tokens * (SELECT log10(coalesce(sum(seen), 0) + 0.1 * (count(*) + 1)) FROM counts)
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out"""
