SELECT retailer, to_timestamp(floor(epoch(fetched_at) / 600) * 600) AS window_start,
       count(*) AS n_fetches,
       count(*) FILTER (status BETWEEN 200 AND 399) AS n_ok,
       count(*) FILTER (status = 429) AS n_throttled,
       n_fetches - n_ok - n_throttled AS n_failed,
       coalesce(sum(n_bytes), 0)::BIGINT AS total_bytes,
       avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM fetches)
GROUP BY retailer, window_start
