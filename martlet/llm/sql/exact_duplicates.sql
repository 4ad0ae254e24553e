-- Documents grouped by their text with white space made single.
SELECT doc_id,
    min(doc_id) OVER same_text AS keep_id,
    count(*) OVER same_text AS group_size,
    doc_id = min(doc_id) OVER same_text AS kept,
    text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW same_text AS (PARTITION BY text_sha256)
