WITH pulls AS (
    SELECT company_id, model, pull_id,
           row_number() OVER (PARTITION BY company_id ORDER BY pull_id) AS pull_no
    FROM $erp_pull_audit
    WHERE model = 'product' AND status = 'complete'
), sightings AS (
    SELECT company_id, id AS product_id, pull_id, pull_no,
           [texts['default_code'], texts['name'], texts['source_type'], texts['categ_id']] AS state
    FROM $pulled_records JOIN pulls USING (company_id, model, pull_id)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id, id, pull_id ORDER BY position) = 1
), runs AS (
    SELECT company_id, product_id, state, min(pull_id) AS first_pull, max(pull_id) AS last_pull
    FROM (SELECT *, pull_no - row_number() OVER (PARTITION BY company_id, product_id,
                                                 state ORDER BY pull_no) AS run
          FROM sightings)
    GROUP BY company_id, product_id, state, run
)
SELECT company_id, product_id,
       (row_number() OVER (PARTITION BY company_id, product_id ORDER BY first_pull))::INT
           AS version_no,
       state[1] AS article_code, state[2] AS article_description, state[3] AS source_type,
       state[4] AS category,
       first_pull AS valid_from_pull,
       (SELECT min(pull_id) FROM pulls
        WHERE pulls.company_id = runs.company_id AND pull_id > last_pull)
           AS valid_to_pull
FROM runs
