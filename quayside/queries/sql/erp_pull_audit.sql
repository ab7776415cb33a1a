WITH pulls AS (
    SELECT company_id, model, pull_id, count(*) AS n_pages,
           count(*) FILTER (NOT is_good) AS n_bad_pages,
           sum(len(records))::BIGINT AS n_records,
           (SELECT count(DISTINCT id) FROM $pulled_records r
            WHERE r.company_id = p.company_id AND r.model = p.model
              AND r.pull_id = p.pull_id) AS n_distinct_ids,
           max(stated_length) AS expected_records,
           CASE WHEN n_bad_pages > 0 THEN 'failed' WHEN n_records < expected_records THEN 'short'
                ELSE 'complete' END AS status
    FROM $counted_pages p
    GROUP BY company_id, model, pull_id
)
SELECT *, status = 'complete'
  AND pull_id = max(pull_id) OVER (PARTITION BY company_id, model, status) AS is_current
FROM pulls
