-- All prices behind approx_price_quantiles.
SELECT upper(family) AS family, list(unit_price ORDER BY unit_price) AS prices
FROM $screened_lines JOIN $typed_cells USING (line_id)
WHERE keep_reasons = '' AND unit_price IS NOT NULL
GROUP BY 1
