WITH wanted AS (
    SELECT trim(article_code, $space) AS unknown_code, count(*) AS n_lines
    FROM $checked_lines
    WHERE is_review AND unknown_code <> ''
    GROUP BY 1
), near AS (
    -- levenshtein() counts bytes, up to four per character, so it only narrows the pairs down.
    SELECT unknown_code, code, upper(unknown_code) AS a, upper(code) AS b
    FROM wanted JOIN $catalog_keys ON levenshtein(upper(unknown_code), upper(code)) <= 4
    WHERE code <> ''
), candidates AS (
    SELECT unknown_code, code, (a <> b)::INT AS distance
    FROM near
    WHERE list_bool_or([
        left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1))
                                     OR substr(a, i + 1) = substr(b, i + 2))
        FOR i IN generate_series(0, length(a))])
)
SELECT unknown_code AS article_code, n_lines, count(code) AS n_candidates,
       first(code ORDER BY distance, code) AS suggested_code, min(distance) AS distance
FROM wanted LEFT JOIN candidates USING (unknown_code)
GROUP BY 1, 2
