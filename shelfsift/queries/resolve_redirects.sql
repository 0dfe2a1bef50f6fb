WITH RECURSIVE answers AS (
    SELECT retailer, locale, run_id, url, if(status >= 300, redirect_to, NULL) AS target
    FROM fetches
    WHERE http_method = 'GET' AND status BETWEEN 200 AND 399
    QUALIFY row_number() OVER (PARTITION BY retailer, locale, run_id, url ORDER BY fetch_id) = 1
), walks AS (
    SELECT retailer, locale, run_id, [url] AS passed, target AS url
    FROM answers WHERE target IS NOT NULL
    UNION ALL
    SELECT retailer, locale, run_id, list_append(passed, url), target
    FROM walks JOIN answers USING (retailer, locale, run_id, url)
    WHERE target IS NOT NULL AND NOT list_contains(passed, url)
)
SELECT retailer, locale, run_id, passed[1] AS url,
       CASE WHEN target IS NOT NULL THEN 'loop' WHEN a.url IS NULL THEN 'dead_end' ELSE 'landed' END
           AS outcome,
       if(target IS NULL, w.url, NULL) AS final_url,
       if(target IS NULL, len(passed)::INTEGER, NULL) AS hops
FROM walks w LEFT JOIN answers a USING (retailer, locale, run_id, url)
WHERE target IS NULL OR list_contains(passed, w.url)
