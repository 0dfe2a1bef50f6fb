-- Lower case without accents stands in for primary strength, which it equals on Latin letters.
WITH addressed AS (
    SELECT u.*, p.url AS product_url
    FROM price_updates u JOIN products p
      ON u.retailer = p.retailer
     AND lower(strip_accents(rtrim(u.url, ' '))) = lower(strip_accents(rtrim(p.url, ' ')))
    WHERE u.price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY p.url <> u.url, p.url) = 1
), latest AS (
    SELECT * REPLACE (coalesce(discount, '') AS discount)
    FROM addressed
    QUALIFY row_number() OVER (PARTITION BY retailer, product_url ORDER BY fetched_at DESC, update_id DESC) = 1
), refreshed AS (
    SELECT p.retailer, p.url, coalesce(u.price, p.price) AS price,
           if(u.price IS NULL, p.old_price, u.old_price) AS old_price,
           coalesce(u.discount, p.discount) AS discount, p.update_date,
           coalesce(u.fetched_at, p.observed_at) AS observed_at,
           u.price IS NOT NULL AND (
               u.price <> p.price OR u.old_price IS DISTINCT FROM p.old_price OR u.discount <> p.discount
           ) AS changed
    FROM products p
    LEFT JOIN latest u ON u.retailer = p.retailer AND u.product_url = p.url AND u.fetched_at >= p.observed_at
)
SELECT * REPLACE (if(changed, TIMESTAMPTZ '2024-03-15 00:00:00+00', update_date) AS update_date)
FROM refreshed
