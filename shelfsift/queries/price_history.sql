WITH instants AS (
    SELECT * FROM price_updates
    WHERE url IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY retailer, url, fetched_at ORDER BY update_id DESC) = 1
), islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY retailer, url ORDER BY fetched_at)
           - row_number() OVER (PARTITION BY retailer, url, price, old_price ORDER BY fetched_at)
               AS island
    FROM instants
), periods AS (
    SELECT retailer, url, price, old_price, min(fetched_at) AS valid_from, count(*) AS n_updates
    FROM islands
    GROUP BY retailer, url, price, old_price, island
)
SELECT retailer, url, valid_from,
       lead(valid_from) OVER (PARTITION BY retailer, url ORDER BY valid_from) AS valid_to,
       price, old_price, n_updates
FROM periods
