SELECT mission_prefix, week_start, count(*) AS n_lines,
       count(*) FILTER (landed_at >= week_start + 14) AS n_late,
       coalesce(sum(line_value), 0)::DECIMAL(38, 2) AS total_value
FROM (SELECT *, date_trunc('week', ship_date)::DATE AS week_start FROM $current_checked_lines)
WHERE week_start IS NOT NULL
GROUP BY mission_prefix, week_start
