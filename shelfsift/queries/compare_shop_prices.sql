WITH coded AS (
    SELECT *,
           upper(replace(list_filter(string_split(name, ' '), lambda word:
               regexp_full_match(word, '[A-Za-z0-9-]+')
               AND regexp_matches(word, '[A-Za-z]')
               AND len(regexp_extract_all(word, '[0-9]')) >= 4)[1], '-', '')) AS model_code
    FROM products
    WHERE price > 0
)
SELECT model_code, currency, count(DISTINCT retailer) AS n_shops, count(*) AS n_products,
       min(price) AS min_price, max(price) AS max_price,
       first(retailer ORDER BY price, retailer, url) AS best_retailer,
       first(url ORDER BY price, retailer, url) AS best_url
FROM coded
WHERE model_code IS NOT NULL
GROUP BY model_code, currency
HAVING n_shops > 1
