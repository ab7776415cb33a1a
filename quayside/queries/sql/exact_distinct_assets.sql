-- The true numbers that approx_distinct_assets estimates.
SELECT coalesce(prefix, 'ALL') AS mission_prefix, coalesce(shipped, 'ALL') AS ship_month,
       count(*) AS n_lines, count(DISTINCT [article_key, serial_key]) AS n_assets
FROM (SELECT mission_prefix AS prefix, ship_month AS shipped, article_key, serial_key
      FROM $checked_lines JOIN $typed_cells USING (line_id))
WHERE article_key <> '' AND serial_key <> ''
GROUP BY CUBE (prefix, shipped)
HAVING count(*) > 0
