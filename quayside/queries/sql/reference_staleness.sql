WITH lists AS (
    SELECT feed, file_name, max(modified_at) AS written_at
    FROM $staged_files
    WHERE area = 'templates' AND folder IS NULL AND file_name IN ('articles.xlsx', 'location.xlsx')
    GROUP BY ALL
)
SELECT feed, min(written_at) AS last_updated, count(file_name) < 2 AS any_missing,
       (DATE '2027-01-07' - last_updated::DATE)::INT AS age_days
FROM (SELECT DISTINCT feed FROM file_listing) LEFT JOIN lists USING (feed)
GROUP BY feed
