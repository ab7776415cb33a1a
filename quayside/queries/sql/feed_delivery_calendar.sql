WITH delivered AS (
    SELECT feed, date_trunc('week', tag_date)::DATE AS week_start,
           make_timestamp(epoch_us(modified_at)) AS landed_at
    FROM inbox_files JOIN $name_tags USING (file_name)
    WHERE is_extract AND tag_date <= DATE '2027-01-10'
), weeks AS (
    SELECT feed, unnest(generate_series(min(week_start), DATE '2027-01-04', INTERVAL 7 DAY))::DATE
               AS week_start
    FROM delivered
    GROUP BY feed
)
SELECT feed, week_start, count(landed_at) AS n_files, min(landed_at) AS first_landed_at,
       CASE WHEN first_landed_at < week_start + 7 THEN 'on_time' WHEN n_files > 0 THEN 'late'
            WHEN week_start = DATE '2027-01-04' THEN 'awaited' ELSE 'missing' END AS status
FROM weeks LEFT JOIN delivered USING (feed, week_start)
GROUP BY feed, week_start
