WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, words, unnest(range(1, len(words) + 1)) AS place FROM texts
), later_windows AS (
    SELECT doc_id, place FROM places
    WHERE place + 12 <= len(words)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[place:place + 12], ' '))
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM later_windows
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, place, words[place] AS word FROM places) ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
