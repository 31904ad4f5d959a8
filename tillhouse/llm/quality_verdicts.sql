WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           count(*) OVER (PARTITION BY source) AS host_documents
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS shingle
    FROM words
    WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE shingle IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, shingle) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[^\x20\x09-\x0D]+') AS normal
    FROM (SELECT doc_id, source, host_documents, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), judged_lines AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normal)
              > greatest(3, least(0.01 * host_documents, 10000)) AS is_frequent
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (is_frequent) AS removed_lines,
           sum(len(normal)) FILTER (is_frequent) AS removed_words
    FROM judged_lines
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed_lines, 0) AS removed_lines,
           coalesce(removed_words, 0)::BIGINT AS removed_words
    FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * removed_words <= n_words AS kept,
       removed_lines, removed_words
FROM measured
