WITH latest AS (
    SELECT u.*
    FROM price_updates u JOIN products p USING (retailer, url)
    WHERE u.price IS NOT NULL AND u.fetched_at >= p.observed_at
    QUALIFY row_number() OVER (
        PARTITION BY retailer, url ORDER BY fetched_at DESC, update_id DESC) = 1
), refreshed AS (
    SELECT p.* REPLACE (
        coalesce(u.price, p.price) AS price,
        if(u.price IS NULL, p.old_price, u.old_price) AS old_price,
        if(u.price IS NULL, p.discount, coalesce(u.discount, '')) AS discount,
        coalesce(u.fetched_at, p.observed_at) AS observed_at)
    FROM products p LEFT JOIN latest u USING (retailer, url)
), compared AS (
    SELECT r.*,
           r.price <> p.price OR r.old_price IS DISTINCT FROM p.old_price
               OR r.discount <> p.discount AS changed
    FROM refreshed r JOIN products p USING (retailer, url)
)
SELECT retailer, url, price, old_price, discount,
       if(changed, TIMESTAMPTZ '2024-03-15 00:00:00+00', update_date) AS update_date,
       observed_at, changed
FROM compared
