-- Where in each document the phrases stand that mark a family of licences.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), found AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER reading = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER reading = 'public' AND lead(word, 2) OVER reading = 'license'
            THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER reading = 'rights' AND lead(word, 2) OVER reading = 'reserved'
            THEN 'reserved'
    END AS family
    FROM placed WINDOW reading AS (PARTITION BY doc_id ORDER BY place) QUALIFY family IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY ALL
