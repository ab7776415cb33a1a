SELECT line_id, batch_id, article_code, location, 'In Transit' AS status,
       pcl_no_serie_lot AS serial_number, project_code, coalesce(marque, '') AS brand,
       left(coalesce(model, ''), 50) AS model,
       concat('Shipped from BDO on ', trim(sdt_dt_enlev, $space),
              chr(10) || 'within Kit ' || nullif(trim(code_kit, $space), '')) AS comment,
       pct_ref_cmde1 AS purchase_reference, 'EUR' AS currency,
       coalesce(replace(trim(prix_vente_unit, $space), ',', '.'), '') AS price,
       fct_no_facture AS invoice_number,
       coalesce(nullif(trim(garantie, $space), '') || ' months', '') AS warranty,
       coalesce(date_fabrication, '') AS manufacturing_date, severity
FROM $checked_lines
