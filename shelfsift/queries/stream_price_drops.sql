WITH instants AS (
    SELECT * FROM price_updates
    WHERE url IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY retailer, url, fetched_at ORDER BY update_id DESC) = 1
)
SELECT update_id, retailer, url, fetched_at,
       lag(price) OVER (PARTITION BY retailer, url ORDER BY fetched_at) AS previous_price, price
FROM instants
QUALIFY 10 * price::DECIMAL(38, 2) <= 9 * previous_price::DECIMAL(38, 2)
