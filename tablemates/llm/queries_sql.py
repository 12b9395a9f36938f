"""Straightforward DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from tablemates.llm.columns import WORD_PATTERN
from tablemates.llm.terms import LETTER_TERM_PATTERN, TERM_PATTERN

LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Lines within edit distance 1 share their first or last third, so pre-filtering on that avoids most distance checks.
DEDUPLICATED_TEXTS = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, (generate_subscripts(parts, 1) - 1)::INT AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), worded AS (
    SELECT *, length(line) AS n FROM lines WHERE regexp_matches(line, '{WORD_PATTERN}')
), alike AS MATERIALIZED (
    SELECT a.doc_id, a.line_no, a.line, b.line AS earlier
    FROM (SELECT *, unnest([n - 1, n, n + 1]) AS wanted FROM worded) a JOIN worded b ON b.n = wanted
    WHERE (b.doc_id, b.line_no) < (a.doc_id, a.line_no)
      AND (starts_with(b.line, left(a.line, a.n // 3)) OR ends_with(b.line, right(a.line, a.n // 3)))
), removed AS (
    SELECT DISTINCT doc_id, line_no, true AS is_removed FROM alike
    WHERE CASE WHEN line = earlier THEN true ELSE length(list_filter(
        range(greatest(length(line), length(earlier))),
        lambda i: left(line, i) = left(earlier, i) AND (
            line[i + 2:] = earlier[i + 2:] OR line[i + 1:] = earlier[i + 2:] OR line[i + 2:] = earlier[i + 1:])
    )) > 0 END
), rewritten AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') AS text,
           list(line_no ORDER BY line_no) FILTER (is_removed) AS removed_lines
    FROM lines LEFT JOIN removed USING (doc_id, line_no) GROUP BY doc_id
)
SELECT doc_id, rewritten.text, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN rewritten USING (doc_id)
"""

HOST_VERDICTS = f"""
WITH split AS (
    SELECT doc_id, source AS host, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines,
           length(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), windows AS (
    SELECT doc_id, start, word, lead(word) OVER in_order AS second, lead(word, 2) OVER in_order AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY start)
), repeated_windows AS (
    SELECT doc_id, start FROM windows QUALIFY count(third) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS n FROM repeated_windows, range(3) AS t(shift) GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, length(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           n_symbols, length(lines) AS n_lines, n_lines - length(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           list_where(
               ['too_short', 'repeated_words', 'symbols', 'repeated_lines'],
               [n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words, 2 * n_dup_lines > n_lines]
           ) AS failed_rules
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules != []) AS failed,
           avg(failed / n) OVER () AS mean, var_pop(failed / n) OVER () AS variance, avg(1 / n) OVER () AS noise
    FROM measured WHERE host IS NOT NULL GROUP BY host
), shrunk AS (
    SELECT host,
           if(mean IN (0, 1) OR noise = 1, 1, (variance / mean / (1 - mean) - noise) / (1 - noise)) AS correlation,
           greatest(2, 1 / greatest(correlation, 1 / 1001) - 1) AS strength,
           (failed + mean * strength) / (n + strength) AS host_failure_rate
    FROM hosts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       failed_rules = [] AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
       host, n_lines, failed_rules, host_failure_rate, coalesce(host_failure_rate, 0) > 0.5 AS host_rejected
FROM measured LEFT JOIN shrunk USING (host)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({LOWER_TEXT}, '{WORD_PATTERN}') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW five AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR start = 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(reached) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id, n
"""

BEST_DOCUMENTS_PER_ITEM = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf,
           sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, unnest(regexp_extract_all({LOWER_TEXT}, '{TERM_PATTERN}')) AS term FROM documents)
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf) AS n_terms FROM postings
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all({LOWER_TEXT}, '{TERM_PATTERN}')) AS term FROM benchmark
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * n_docs) // n_terms)))
    )::BIGINT AS score
    FROM asked JOIN postings USING (term), corpus GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

SOURCE_DIVERGENCES = f"""
WITH split AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({LOWER_TEXT}, '{LETTER_TERM_PATTERN}') AS terms
    FROM documents
), used AS (
    SELECT lang, source, term, count(*) AS uses, count(DISTINCT doc_id) AS n_docs
    FROM (SELECT doc_id, lang, source, unnest(terms) AS term FROM split) GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT lang, source, term, coalesce(uses, 0) AS n,
           1 + (1000000000 * (n + 5)) // sum(n + 5) OVER one_group AS p,
           1 + (1000000000 * (lang_uses + 5)) // sum(lang_uses + 5) OVER one_group AS q
    FROM (SELECT lang, term, sum(uses) AS lang_uses FROM used GROUP BY ALL HAVING sum(n_docs) >= 30)
    JOIN (SELECT DISTINCT lang, source FROM split) USING (lang) LEFT JOIN used USING (lang, source, term)
    WINDOW one_group AS (PARTITION BY lang, source)
), valued AS (
    SELECT lang, source, 'pair' AS part, item, sum(difference)::BIGINT AS value
    FROM (
        SELECT lang, a.source, b.source AS item, abs(a.p - b.p) AS difference
        FROM shares a JOIN shares b USING (lang, term)
        UNION ALL SELECT lang, source, item, 0
        FROM (SELECT DISTINCT lang, source FROM split) NATURAL JOIN (SELECT DISTINCT lang, source AS item FROM split)
    ) WHERE source != item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM valued QUALIFY part = 'pair' OR rank <= 50
"""
