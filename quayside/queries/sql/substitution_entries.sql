SELECT row_no, trim(article, $space) AS article, trim(article_compose, $space) AS target
FROM article_substitutions s
WHERE s.article NOT IN $markers AND article_compose NOT IN $markers
