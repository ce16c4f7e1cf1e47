WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents WHERE doc_id IS NOT NULL
), postings AS MATERIALIZED (
    SELECT doc_id, row_no, size, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, row_no, len(words) AS size, unnest(words) AS term FROM texts)
    GROUP BY doc_id, row_no, size, term
), corpus AS (
    SELECT count(*) AS n, avg(len(words)) AS mean FROM texts
), scores AS (
    SELECT query_id, doc_id,
           round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * size / mean))), 6) AS score
    FROM (SELECT DISTINCT doc_id AS query_id, term FROM postings WHERE doc_id % 50 = 0) JOIN postings USING (term), corpus
    GROUP BY query_id, doc_id, row_no
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
