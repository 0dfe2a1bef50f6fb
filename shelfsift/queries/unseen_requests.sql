SELECT min(request_id) AS request_id, r.retailer, r.locale, r.run_id,
       arg_min(stage, request_id) AS stage, r.http_method, r.url, r.request_body,
       count(DISTINCT request_id) AS n_requests, count(DISTINCT fetch_id) AS n_attempts
FROM requests r LEFT JOIN fetches f
     ON (r.retailer, r.locale, r.run_id, r.http_method, r.url)
      = (f.retailer, f.locale, f.run_id, f.http_method, f.url)
    AND r.request_body IS NOT DISTINCT FROM f.request_body
GROUP BY ALL
HAVING count(*) FILTER (status BETWEEN 200 AND 399) = 0
