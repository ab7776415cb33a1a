WITH failed AS (
    SELECT trim(coalesce(article_code, ''), $space) AS code, batch_id, feed, mission_prefix,
           landed_at,
           nullif(trim(art_des1, $space), '') AS wording,
           count(*) OVER (PARTITION BY code, wording) AS frequency
    FROM $current_checked_lines
    WHERE is_review
)
SELECT code AS article_code, count(*) AS n_lines, count(DISTINCT batch_id) AS n_batches,
       count(DISTINCT feed) AS n_feeds, count(DISTINCT mission_prefix) AS n_missions,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       first(wording ORDER BY frequency DESC, wording) FILTER (wording IS NOT NULL) AS description,
       rank() OVER (ORDER BY count(*) DESC) AS backlog_rank
FROM failed
GROUP BY code
