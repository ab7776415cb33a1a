WITH weeks AS (
    SELECT feed, date_trunc('week', tag_date)::DATE AS week_start, sum(n_total)::BIGINT AS n_lines,
           sum(n_imported)::BIGINT AS n_imported, sum(n_imported - n_clean)::BIGINT AS n_flagged
    FROM $current_batches JOIN $batch_counts USING (batch_id)
    WHERE tag_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT w.*, w.n_flagged / nullif(w.n_imported, 0) AS flagged_share,
       sum(p.n_flagged) / nullif(sum(p.n_imported), 0) AS prior_share,
       w.n_lines / nullif(avg(p.n_lines), 0) AS volume_ratio
FROM weeks w
LEFT JOIN weeks p ON p.feed = w.feed AND p.week_start BETWEEN w.week_start - 28 AND w.week_start - 7
GROUP BY w.feed, w.week_start, w.n_lines, w.n_imported, w.n_flagged
