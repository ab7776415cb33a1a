SELECT location, project_code, count(*) AS n_assets, count(*) FILTER (ends IS NULL) AS n_unknown,
       count(*) FILTER (ends < today) AS n_expired,
       count(*) FILTER (ends BETWEEN today AND today + 90) AS n_expiring,
       count(*) FILTER (ends > today + 90) AS n_covered,
       min(ends) FILTER (ends >= today) AS next_expiry
FROM (SELECT *, DATE '2027-01-07' AS today, (ship_date + to_months(warranty_months))::DATE AS ends
      FROM $asset_register_load JOIN $typed_cells USING (line_id))
GROUP BY location, project_code
