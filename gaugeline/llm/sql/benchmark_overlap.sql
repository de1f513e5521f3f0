WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, CAST(item_id AS VARCHAR), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE doc_id IS NULL AND len(words) > 0
), numbered AS (
    SELECT row_number() OVER () AS text_no, * FROM worded
), single_words AS (
    SELECT text_no, doc_id, item_id, len(words) AS n_words,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM single_words
), windows AS (
    SELECT doc_id, item_id, n_words, place, n, array_to_string(run[1:n], ' ') AS phrase
    FROM runs JOIN lengths ON len(run) >= n
), hit_words AS (
    SELECT document.doc_id, item.item_id,
        unnest(range(document.place, document.place + document.n)) AS place
    FROM windows AS document JOIN windows AS item USING (phrase)
    WHERE document.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.n = least(item.n_words, 13)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
