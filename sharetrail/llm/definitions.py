"""DuckDB reference queries for the corpus job results that SQL can express. Input tables must exist as views."""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

# Counts and pass/fail result for the base quality rules. Compression bands are omitted because SQL cannot compress.
BASE_QUALITY_SQL = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [one FOR one IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(one, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM parts
), windows AS (
    SELECT doc_id, place, n_words,
        string_agg(word, ' ') OVER eight AS words
    FROM numbered
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE place + 7 <= n_words QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_words FROM repeated, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.n_words, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * n_repeat_words > 30 * len(words) AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""

# Identifies the page that stores each payload. The digest is hex-encoded because SQL has no Base32 function.
ARCHIVE_RECORDS_SQL = """
WITH held AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS holder
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_sha1,
    IF(page_id = holder, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM held
"""


def crc32_sql(int_expr: str) -> str:
    """Build SQL for the CRC-32 of an integer's decimal string, computed bitwise because DuckDB has no built-in."""
    steps = f"flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split({int_expr}::VARCHAR, '')])"
    reducer = f"lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * {0xEDB88320})"
    return f"xor(list_reduce({steps}, {reducer}, {2**32 - 1}), {2**32 - 1})"


# Token counts and the unigram baseline score. The language model's own score is omitted because SQL cannot train it.
UNIGRAM_SCORES_SQL = rf"""
WITH lowered AS (
    SELECT doc_id, {crc32_sql("doc_id")} % 10 = 0 AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' ')) AS word
    FROM lowered
), counts AS (
    SELECT word, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, train_tokens + 0.1::DOUBLE * (count(*) + 1) AS smoothed FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1::DOUBLE) / smoothed)) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, train_tokens
"""
