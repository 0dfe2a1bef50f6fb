WITH RECURSIVE links AS (
    SELECT DISTINCT parent_fetch_id, fetch_id
    FROM requests r JOIN fetches f
         ON (r.retailer, r.locale, r.run_id, r.http_method, r.url)
          = (f.retailer, f.locale, f.run_id, f.http_method, f.url)
        AND r.request_body IS NOT DISTINCT FROM f.request_body
), reached (fetch_id, depth) USING KEY (fetch_id) AS (
    SELECT fetch_id, 0 FROM links WHERE parent_fetch_id IS NULL
    UNION ALL
    SELECT DISTINCT links.fetch_id, depth + 1
    FROM reached JOIN links ON parent_fetch_id = reached.fetch_id
    WHERE links.fetch_id NOT IN (SELECT fetch_id FROM recurring.reached)
)
SELECT DISTINCT fetch_id, retailer, locale, run_id, url, depth
FROM reached JOIN fetches USING (fetch_id)
