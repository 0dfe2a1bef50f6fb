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
), on_sale AS (
    SELECT *,
           CAST(10000 * (old_price - price)::DECIMAL(38, 2) AS HUGEINT)
               // CAST(100 * old_price::DECIMAL(38, 2) AS HUGEINT) AS percent_off
    FROM refreshed
    WHERE price > 0 AND price < old_price
)
SELECT retailer, locale, category,
       CAST(row_number() OVER (
           PARTITION BY retailer, locale, category
           ORDER BY percent_off DESC, old_price - price DESC, url) AS INTEGER) AS place,
       url, name, price, old_price, percent_off::INTEGER AS percent_off
FROM on_sale
QUALIFY place <= 10
