-- Each count is that of the whole corpus less that of the document being scored.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), ngrams AS (
    SELECT *, lag(word) OVER in_order AS one_back, lag(word, 2) OVER in_order AS two_back
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS c1,
        count(*) OVER (PARTITION BY one_back, word) - count(*) OVER (PARTITION BY one_back, word, doc_id) AS c2,
        count(*) OVER (PARTITION BY two_back, one_back, word)
            - count(*) OVER (PARTITION BY two_back, one_back, word, doc_id) AS c3
    FROM ngrams
), scored AS (
    SELECT doc_id, c1 = 0 AS unknown, CASE place WHEN 0 THEN false WHEN 1 THEN c2 = 0 ELSE c3 = 0 END AS backed_off,
        if(c1 > 0, c1 / c0, 1 / (c0 + 1)) AS s1,
        CASE WHEN place < 1 THEN s1 WHEN c2 > 0 THEN c2 / context1 ELSE 0.4 * s1 END AS s2,
        CASE WHEN place < 2 THEN s2 WHEN c3 > 0 THEN c3 / context2 ELSE 0.4 * s2 END AS s3
    FROM (
        SELECT *, lag(c1) OVER in_order AS context1, lag(c2) OVER in_order AS context2
        FROM counted WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    )
)
SELECT doc_id, count(s3) AS n_words, coalesce(sum(log10(s3)), 0) AS log10_score, pow(10, -avg(log10(s3))) AS perplexity,
    count(*) FILTER (backed_off) AS n_backed_off, count(*) FILTER (unknown) AS n_unknown
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
