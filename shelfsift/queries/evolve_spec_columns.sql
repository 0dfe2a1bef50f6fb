WITH trimmed AS (
    SELECT retailer, locale, run_id, url, pos,
           nullif(regexp_replace(spec_key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS k,
           nullif(regexp_replace(spec_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS v
    FROM spec_pairs
), cells AS (
    SELECT retailer, url, 'specs_' || translate(lower(k), ' `', '_''') AS column_name, v, pos
    FROM trimmed SEMI JOIN products USING (retailer, locale, url)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY retailer, url)
    UNION ALL
    SELECT retailer, url, 'specs_colour', specs_colour, NULL FROM products
    UNION ALL
    SELECT retailer, url, 'specs_material', specs_material, NULL FROM products
)
SELECT retailer, url, column_name, last(v ORDER BY pos NULLS FIRST) AS cell_value
FROM cells
WHERE column_name IS NOT NULL
GROUP BY ALL
HAVING cell_value IS NOT NULL
