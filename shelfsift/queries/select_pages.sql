SELECT response_id, retailer, locale, run_id, run_mode, stage, http_method, url, request_body,
       length(body)::INTEGER AS body_chars
FROM responses
WHERE status = 200 AND body IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY retailer, locale, run_id, http_method, url, request_body ORDER BY response_id) = 1
