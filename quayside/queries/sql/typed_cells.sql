-- The well-formed prices, counts and dates of every line.
SELECT line_id,
       CASE WHEN regexp_full_match(prix_vente_unit, '[0-9]{1,9}([.,][0-9]{1,2})?')
            THEN replace(prix_vente_unit, ',', '.')::DECIMAL(11, 2) END AS unit_price,
       CASE WHEN regexp_full_match(qte, '[0-9]{1,4}') THEN qte::INT END AS quantity,
       CASE WHEN regexp_full_match(garantie, '[0-9]{1,4}')
           THEN garantie::INT END AS warranty_months,
       CASE WHEN regexp_full_match(sdt_dt_enlev, '[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}')
            THEN try_strptime(sdt_dt_enlev, '%d/%m/%Y')::DATE END AS ship_date,
       CASE WHEN regexp_full_match(date_fabrication, '[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}')
            THEN try_strptime(date_fabrication, '%d/%m/%Y')::DATE END AS made_on,
       unit_price::DECIMAL(24, 2) * quantity AS line_value,
       coalesce(strftime(ship_date, '%Y-%m'), 'unknown') AS ship_month
FROM (SELECT line_id, trim(COLUMNS(* EXCLUDE (line_id, batch_id)), $space) FROM shipment_lines)
