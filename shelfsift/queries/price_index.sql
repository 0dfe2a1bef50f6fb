WITH prices AS (
    SELECT retailer, url, products.locale, unnest([category, NULL]) AS category, run_id, last.price
    FROM (
        SELECT * FROM price_updates WHERE price > 0
        QUALIFY row_number() OVER (PARTITION BY retailer, url, run_id ORDER BY fetched_at DESC, update_id DESC) = 1
    ) last JOIN products USING (retailer, url)
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY retailer, locale, category ORDER BY run_id) AS night FROM prices
), runs AS (
    SELECT now.retailer, now.locale, now.category, now.run_id,
           count(*) AS n_products,
           count(earlier.price) AS n_matched,
           coalesce(geomean(now.price::DOUBLE / earlier.price::DOUBLE), 1) AS price_ratio
    FROM numbered now LEFT JOIN numbered earlier
      ON now.retailer = earlier.retailer AND now.url = earlier.url
     AND now.category IS NOT DISTINCT FROM earlier.category AND now.night = earlier.night + 1
     AND now.price <= 10 * earlier.price::DECIMAL(24, 2) AND earlier.price <= 10 * now.price::DECIMAL(24, 2)
    GROUP BY ALL
)
SELECT *, 100 * product(price_ratio) OVER (PARTITION BY retailer, locale, category ORDER BY run_id) AS index_value
FROM runs
