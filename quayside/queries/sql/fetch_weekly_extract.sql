WITH newest AS (
    SELECT feed, count(*) OVER (PARTITION BY feed) AS n, file_id, file_name, name_date
    FROM inbox_files JOIN $name_tags USING (file_name)
    WHERE is_extract
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY file_name DESC, file_id DESC) = 1
)
SELECT feed, coalesce(n, 0) AS n_candidates, file_id, file_name, name_date AS file_date,
       CASE WHEN n IS NULL THEN 'not_ready' WHEN name_date IS NULL THEN 'error'
            WHEN yearweek(name_date) = yearweek(DATE '2027-01-07') THEN 'ready'
            ELSE 'not_ready' END AS status,
       if(status = 'ready', 'Y26W53', NULL) AS week_tag
FROM (SELECT DISTINCT feed FROM inbox_files) LEFT JOIN newest USING (feed)
