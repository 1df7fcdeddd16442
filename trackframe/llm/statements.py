"""DuckDB SQL reference implementations of selected queries, used by the tests."""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(documents.text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY doc_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(whole, '\p{Lu}')) AS n_capitals,
        len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless_words
    FROM texts LEFT JOIN covered USING (doc_id)
), ledger AS (
    SELECT *,
        (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::INT
        + 4 * (4 * n_symbols > n_words)::INT
        + 8 * (2 * n_dup_lines > n_lines)::INT
        + 16 * (2 * n_capitals > word_chars)::INT
        + 32 * (5 * n_letterless_words > 3 * n_words)::INT
        + 64 * (word_chars < 2 * n_words)::INT
        + 128 * (word_chars > 20 * n_words)::INT
        + 256 * (n_words < 50)::INT
        + 512 * (10 * n_symbols > n_words)::INT AS failure_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failure_bits % 4 > 0 AS base_failed, failure_bits % 256 = 0 AS kept,
    n_lines, n_capitals, n_letterless_words, failure_bits, 'standard-1' AS policy
FROM ledger
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""
