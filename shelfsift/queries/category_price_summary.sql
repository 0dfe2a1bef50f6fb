SELECT retailer, locale, currency,
       CAST(2 - grouping(category) - grouping(sub_category) AS INTEGER) AS depth,
       category, sub_category,
       count(*) AS n_products,
       count(DISTINCT nullif(brand_name, '')) AS n_brands,
       count(*) FILTER (old_price > price) AS n_on_sale,
       min(price) AS min_price,
       list_sort(list(price))[(count(*) + 1) // 2] AS median_price,
       max(price) AS max_price
FROM products
WHERE price > 0
GROUP BY retailer, locale, currency, ROLLUP (category, sub_category)
