WITH runs AS (
    SELECT retailer, locale, run_id, min(fetched_at) AS began_at FROM price_updates GROUP BY ALL
), seen AS (
    SELECT retailer, url, p.locale, name, greatest(max(observed_at), max(fetched_at)) AS last_seen_at
    FROM products p LEFT JOIN price_updates USING (retailer, url)
    GROUP BY ALL
)
SELECT retailer, url, locale, name, last_seen_at, count(*)::INTEGER AS n_missed_runs
FROM seen JOIN runs USING (retailer, locale)
WHERE began_at > last_seen_at
GROUP BY ALL
HAVING n_missed_runs >= 2
