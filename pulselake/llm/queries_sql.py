"""What some corpus queries return, stated in plain SQL for DuckDB. The tests hold the queries to it."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_WORDS_SQL = r"""
    SELECT * FROM (SELECT {id} AS id, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM {table})
    WHERE len(words) > 0
"""

_SHINGLES_SQL = """
    SELECT DISTINCT id, unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)])
        AS shingle
    FROM {texts}
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH items AS (SELECT *, least(len(words), 5) AS width FROM ({_WORDS_SQL.format(id="item_id", table="benchmark")})),
docs AS (SELECT * FROM ({_WORDS_SQL.format(id="doc_id", table="documents")}), (SELECT DISTINCT width FROM items)),
held AS ({_SHINGLES_SQL.format(texts="docs")}),
wanted AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({_SHINGLES_SQL.format(texts="items")}))
SELECT held.id AS doc_id, wanted.id AS item_id, size::INT AS item_shingles, count(*)::INT AS shared_shingles,
       count(*) / size AS containment
FROM held JOIN wanted USING (shingle)
GROUP BY held.id, wanted.id, size
HAVING 5 * count(*) >= 4 * size
"""
