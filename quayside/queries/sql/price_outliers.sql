WITH priced AS (
    SELECT line_id, batch_id, article_key, unit_price AS price
    FROM $current_checked_lines
    WHERE article_key <> '' AND unit_price > 0
), medians AS (
    SELECT article_key, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS n_priced
    FROM priced
    GROUP BY article_key
)
SELECT *, if(price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (article_key)
WHERE n_priced >= 5 AND (price >= 10 * median_price OR 10 * price <= median_price)
