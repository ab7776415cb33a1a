WITH current AS (
    FROM $packed_lines SEMI JOIN $current_batches USING (batch_id)
), contents AS (
    SELECT kit_code, kit_serial, code AS component_code, count(*) AS n,
           count(DISTINCT kit_serial) OVER (PARTITION BY kit_code) AS n_instances,
           count(*) OVER (PARTITION BY kit_code, code, count(*)) AS frequency
    FROM current
    WHERE is_packed AND code IS NOT NULL
    GROUP BY kit_code, kit_serial, code
), usual AS (
    SELECT component_code, kit_code, n_instances, count(*) AS n_with_component,
           first(n ORDER BY frequency DESC, n) AS lines_per_kit
    FROM contents
    GROUP BY ALL
    HAVING count(*) >= n_instances / 2
)
SELECT line_id, usual.*
FROM $kit_worklist JOIN current USING (line_id) JOIN usual ON usual.kit_code = current.code
