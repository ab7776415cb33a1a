WITH pairs AS (
    SELECT batch_id, lag(batch_id) OVER (PARTITION BY feed, date_tag ORDER BY landed_at, batch_id)
               AS previous_batch_id
    FROM $deliveries
    WHERE date_tag IS NOT NULL
    QUALIFY previous_batch_id IS NOT NULL
), bags AS (
    SELECT batch_id AS delivered_in, upper(trim(coalesce(fcl_art_code, ''), $space)) AS article_key,
           upper(trim(coalesce(pcl_no_serie_lot, ''), $space)) AS serial_key,
           list_sort(list(to_json([$cells])::VARCHAR)) AS bag
    FROM $conformed_lines
    GROUP BY 1, 2, 3
)
SELECT batch_id, article_key, serial_key, previous_batch_id,
       coalesce(len(b.bag), 0) AS n_before, coalesce(len(a.bag), 0) AS n_after,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed'
            ELSE 'changed' END AS change_type
FROM (FROM pairs JOIN bags ON delivered_in = previous_batch_id) b
FULL JOIN (FROM pairs JOIN bags ON delivered_in = batch_id) a
    USING (batch_id, previous_batch_id, article_key, serial_key)
WHERE a.bag IS DISTINCT FROM b.bag
