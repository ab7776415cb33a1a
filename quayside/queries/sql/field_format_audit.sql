WITH cells AS (
    SELECT batch_id, line_id,
           unnest(['prix_vente_unit', 'qte', 'garantie', 'sdt_dt_enlev', 'date_fabrication',
                   'model']) AS column_name,
           unnest([prix_vente_unit, qte, garantie, sdt_dt_enlev, date_fabrication, model]) AS cell,
           unnest([unit_price IS NOT NULL, quantity IS NOT NULL, warranty_months IS NOT NULL,
                   ship_date IS NOT NULL, made_on IS NOT NULL, length(model) <= 50]) AS well_formed
    FROM $conformed_lines JOIN $typed_cells USING (line_id)
)
SELECT batch_id, column_name, count(*) FILTER (blank) AS n_blank,
       count(*) FILTER (NOT blank AND well_formed) AS n_valid,
       count(*) FILTER (NOT blank AND NOT well_formed) AS n_invalid,
       arg_min(cell, line_id) FILTER (NOT blank AND NOT well_formed) AS example
FROM (SELECT *, trim(coalesce(cell, ''), $space) = '' AS blank FROM cells)
GROUP BY batch_id, column_name
