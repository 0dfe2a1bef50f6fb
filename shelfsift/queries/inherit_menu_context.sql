WITH RECURSIVE own AS (
    SELECT fetch_id, parent_fetch_id, category, sub_category
    FROM fetches f LEFT JOIN requests r
         ON (r.retailer, r.locale, r.run_id, r.http_method, r.url)
          = (f.retailer, f.locale, f.run_id, f.http_method, f.url)
        AND r.request_body IS NOT DISTINCT FROM f.request_body
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY request_id) = 1
), handed_down AS (
    SELECT fetch_id, category, sub_category, 0 AS hops FROM own WHERE category IS NOT NULL
    UNION ALL
    SELECT own.fetch_id, parent.category, parent.sub_category, hops + 1
    FROM handed_down parent JOIN own ON parent_fetch_id = parent.fetch_id
    WHERE own.category IS NULL
)
SELECT fetch_id, h.category, h.sub_category, hops FROM own LEFT JOIN handed_down h USING (fetch_id)
