WITH claims AS (
    SELECT retailer, url, old_price, min(fetched_at) AS first_claimed_at
    FROM price_updates
    WHERE url IS NOT NULL AND price > 0 AND old_price > price
    GROUP BY ALL
)
SELECT c.retailer, c.url, c.old_price, first_claimed_at, max(u.price) AS highest_before,
       CASE WHEN highest_before >= c.old_price THEN 'charged'
            WHEN highest_before < c.old_price THEN 'inflated'
            ELSE 'unknown' END AS verdict
FROM claims c LEFT JOIN price_updates u
     ON u.retailer = c.retailer AND u.url = c.url AND u.price > 0 AND fetched_at < first_claimed_at
GROUP BY c.retailer, c.url, c.old_price, first_claimed_at
