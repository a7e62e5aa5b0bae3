"""Brute-force DuckDB SQL reference implementations of the functions in `queries`.

The first three statements return a query's full result. The others return only the columns that do
not depend on a trained model or on randomness. All of them assume that ids are unique.
"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_TERM_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_TEXT_EXPR = "coalesce(text, '')"


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


SUFFIX_ARRAY_DEDUP = f"""
WITH bytes AS (
    SELECT doc_id, unnest(spelt) AS byte, generate_subscripts(spelt, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS spelt FROM documents)
), strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS string
    FROM bytes
), judged AS (
    SELECT *, length(string) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM strings
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
), spans AS (
    SELECT *, gone > lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i + 1:i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower_sql(_TEXT_EXPR)}, {_WORD_PATTERN}) AS words FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(doc_id, here) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here)
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
    min(here) AS component_id, min(here) = doc_id AS kept
FROM reached r
GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(site, prefix, verdict, is_fallback) AS (
    VALUES ('net', '/', 'block', false), ('example.net', '/en/', 'allow', false),
        ('example.com', '/de/', 'block', false), ('org', '/fr/', 'allow', false),
        ('*casino*', '', 'block', true), ('*cheap-pills*', '', 'block', true),
        ('spam-*', '', 'block', true), ('xxx', '', 'block', true),
        ('*', '*/wp-admin/', 'block', true), ('*', '*/wp-login.php', 'block', true)
), located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS parts,
        {_ascii_lower_sql("parts['h']")} AS host, parts['p'] AS path
    FROM pages
)
SELECT page_id, host, path, if(NOT is_fallback, site || prefix, NULL) AS rule,
    coalesce(verdict, 'allow') AS verdict, if(is_fallback, site || prefix, NULL) AS fallback
FROM located LEFT JOIN rules ON ('.' || host) GLOB ('*.' || site) AND path GLOB (prefix || '*')
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY is_fallback, length(site || prefix) DESC, site || prefix) = 1
"""

# DuckDB has no CRC-32, so this reads a precomputed `folds` table (doc_id, held_out).
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all({_ascii_lower_sql(_TEXT_EXPR)}, {_WORD_PATTERN}), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    fsum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

QUALITY_MEASURES = f"""
WITH split AS (
    SELECT doc_id, {_TEXT_EXPR} AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest([words[i + 1:i + 5] FOR i IN range(len(words) - 4)]) AS run,
        unnest(range(len(words) - 4)) AS start
    FROM split
), repeated AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 5)) AS place
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(*) AS covered FROM repeated GROUP BY ALL) USING (doc_id)
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT *, if(refers_to IS NULL, 'response', 'revisit') AS record_type FROM payloads
"""

EXACT_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql(_TEXT_EXPR)}, {_TERM_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_ascii_lower_sql(_TEXT_EXPR)}, {_TERM_PATTERN}) AS words,
        least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
        unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
