-- Lower case without accents stands in for primary strength, which it equals on Latin letters.
WITH spellings AS (
    SELECT retailer, url, bool_or(update_id IS NULL) AS is_stored, count(DISTINCT update_id) AS n_updates
    FROM (SELECT retailer, url, update_id FROM price_updates UNION ALL SELECT retailer, url, NULL FROM products)
    WHERE url IS NOT NULL
    GROUP BY ALL
)
SELECT retailer, url, min(url) OVER same_key AS group_url, count(*) OVER same_key AS n_spellings,
       (count_if(is_stored) OVER same_key)::BIGINT AS n_stored, is_stored, n_updates
FROM spellings
WINDOW same_key AS (PARTITION BY retailer, lower(strip_accents(rtrim(url, ' '))))
QUALIFY n_spellings > 1
