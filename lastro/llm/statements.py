"""Reference implementations of some of the corpus jobs in plain DuckDB SQL."""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.steps, v.steps)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION SELECT true, item_id, text FROM benchmark
    )
),
windows AS (
    SELECT id, place, size, array_to_string(words[place : place + size - 1], ' ') AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - size + 2)) AS place
        FROM (SELECT *, least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0)
    )
),
phrases AS (
    SELECT id, unnest([
        {'place': p, 'phrase': array_to_string(words[p : p + size - 1], ' ')}
        FOR p IN range(1, len(words) - size + 2)
    ], recursive := true)
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT d.id, w.id AS item_id, d.place, w.size, d.place - w.place AS alignment
    FROM phrases d JOIN windows w USING (phrase)
),
covered AS (
    SELECT
        id,
        count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM hits)
    GROUP BY id
),
runs AS (
    SELECT id, max(place + size) - min(place) AS length
    FROM (
        SELECT
            *, place - row_number() OVER (PARTITION BY id, item_id, alignment ORDER BY place) AS run
        FROM hits
    )
    GROUP BY id, item_id, alignment, run
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(covered.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated,
    (SELECT coalesce(max(length), 0) FROM runs WHERE runs.id = texts.id) AS longest_match
FROM texts LEFT JOIN covered USING (id)
WHERE NOT is_item
"""
