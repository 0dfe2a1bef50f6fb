WITH trimmed AS (
    SELECT retailer, locale, run_id, url, pos,
           nullif(regexp_replace(spec_key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS k,
           nullif(regexp_replace(spec_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS v
    FROM spec_pairs
), latest AS (
    SELECT * FROM trimmed
    QUALIFY row_number() OVER (PARTITION BY retailer, locale, run_id, url, k ORDER BY pos DESC) = 1
)
SELECT retailer, locale, run_id, url,
       concat('{', string_agg(to_json(k) || ':' || coalesce(to_json(v), 'null'), ',' ORDER BY k), '}')
           AS specs,
       count(k)::INTEGER AS n_keys
FROM latest
GROUP BY ALL
