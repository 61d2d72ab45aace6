WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place,
        unnest([words[i:i + 12] FOR i IN range(1, len(words) + 1)]) AS phrase
    FROM docs
), windows AS (
    SELECT doc_id, word, place,
        len(phrase) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeated
    FROM words
), judged AS (
    SELECT doc_id, word, place,
        bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM windows
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
