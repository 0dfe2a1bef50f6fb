WITH counting AS MATERIALIZED (
    SELECT retailer, category, url, specs, count(*) OVER (PARTITION BY retailer, category) AS n_all
    FROM products
    WHERE CASE WHEN json_valid(specs) THEN json_type(specs) = 'OBJECT' END
), filled AS (
    SELECT retailer, category, url, n_all,
           nullif(regexp_replace(entry.key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS k
    FROM counting, json_each(specs) AS entry
    WHERE entry.type = 'VARCHAR' AND regexp_matches(entry.value ->> '$', '[^\s\v\x85\pZ]')
)
SELECT retailer, category, translate(lower(k), ' `', '_''') AS spec_key,
       count(DISTINCT url) AS n_products, count(DISTINCT url) / any_value(n_all) AS share
FROM filled
WHERE k IS NOT NULL
GROUP BY ALL
