-- Components of the documents whose three-word shingles have a Jaccard similarity of 0.9.
-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        translate(string_agg(word, ' ') OVER ahead, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS shingle
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY place = 1 OR place + 2 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 90 * (one.n_shingles + other.n_shingles - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, links.partner FROM reach JOIN links ON reach.reached = links.doc_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links,
    min(reached) = doc_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
