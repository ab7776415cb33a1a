WITH texts AS (
    SELECT true AS is_unknown, article_code, description FROM $review_backlog
    WHERE article_code <> ''
    UNION ALL
    SELECT false, article_code, min(article_description)
    FROM $stripped_catalog GROUP BY article_code
), words AS (
    SELECT *, unnest(word_set) AS word, len(word_set) AS n_words
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(description), '[\pL0-9]+')) AS word_set
          FROM texts)
)
SELECT u.article_code, k.article_code AS catalog_code,
       count(*) / (u.n_words + k.n_words - count(*)) AS similarity
FROM words u JOIN words k USING (word)
WHERE u.is_unknown AND NOT k.is_unknown
GROUP BY u.article_code, k.article_code, u.n_words, k.n_words
HAVING similarity >= 0.8
