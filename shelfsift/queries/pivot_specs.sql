WITH trimmed AS (
    SELECT retailer, locale, run_id, url, pos,
           nullif(regexp_replace(spec_key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS k,
           nullif(regexp_replace(spec_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS v
    FROM spec_pairs
), named AS (
    SELECT *, translate(lower(k), ' `', '_''') AS name FROM trimmed
)
SELECT retailer, locale, run_id, url,
       last(v ORDER BY pos) FILTER (name = 'colour') AS specs_colour,
       last(v ORDER BY pos) FILTER (name = 'material') AS specs_material,
       last(v ORDER BY pos) FILTER (name = 'model') AS specs_model,
       last(v ORDER BY pos) FILTER (name = 'weight') AS specs_weight,
       last(v ORDER BY pos) FILTER (name = 'has_timer') AS specs_has_timer
FROM named
GROUP BY ALL
