"""DuckDB reference queries for the :mod:`panelbook.llm.queries` columns expressible in SQL."""

REPETITION_COUNTS = r"""
WITH split AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
    windows AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS gram
        FROM placed),
    covered AS (
        SELECT doc_id, unnest(range(place, place + 5)) AS place
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1)),
    measured AS (
        SELECT *, [line FOR line IN string_split(whole, chr(10))
                   IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
               (SELECT count(DISTINCT place) FROM covered c WHERE c.doc_id = s.doc_id) AS repeats
        FROM split s)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, repeats AS n_repeat_words,
       n_words < 10 OR 100 * repeats > 20 * n_words AS base_failed
FROM measured
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_HITS = f"""
WITH split AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
    windows AS (
        SELECT item, words[start:start + 9] AS gram
        FROM items, generate_series(1, greatest(len(words) - 9, 1)) starts(start)
        WHERE len(words) > 0),
    placed AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
    runs AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM placed),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + size)) AS place
        FROM runs, (SELECT DISTINCT len(gram) AS size FROM windows), windows
        WHERE run[1:size] = gram AND len(gram) = size)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

BASE_SECRET_COUNTS = r"""
SELECT doc_id,
       len([secret FOR secret IN regexp_extract_all(whole,
            '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1)
            IF length(secret) >= 6]) AS n_assign,
       len(regexp_extract_all(whole, 'AKIA[A-Z0-9]{16,}')) AS n_access,
       len(regexp_extract_all(whole, '[0-9a-f]{24,}')) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)
"""
