"""What plain DuckDB SQL can state of the corpus queries' results. The tests compare the two."""

TEXT_METRICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, one, two, three) AS occurrences
    FROM (
        SELECT doc_id, generate_subscripts(words, 1) AS start,
            unnest(words) AS one, unnest(words[2:]) AS two, unnest(words[3:]) AS three
        FROM texts
    )
    WHERE three IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([start, start + 1, start + 2]) AS place FROM windows WHERE occurrences > 1)
    GROUP BY doc_id
), lines AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled
    FROM texts
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines,
    coalesce(repeats.n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(repeats.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM lines LEFT JOIN repeats USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_dot_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""
