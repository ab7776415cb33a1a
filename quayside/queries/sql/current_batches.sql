SELECT *, count(*) OVER (PARTITION BY feed, date_tag) AS n_deliveries
FROM $deliveries
WHERE date_tag IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, date_tag ORDER BY landed_at DESC, batch_id DESC) = 1
