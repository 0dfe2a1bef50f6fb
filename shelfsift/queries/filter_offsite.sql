WITH hosts AS (
    SELECT DISTINCT request_id, retailer, locale, url,
           regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS authority,
           nullif(lower(regexp_replace(string_split(authority, '@')[-1], ':[0-9]*$', '')), '') AS host
    FROM requests
)
SELECT request_id, retailer, url, host,
       allowed_domain IS NULL OR coalesce(
           host = lower(allowed_domain) OR ends_with(host, '.' || lower(allowed_domain)), false)
           AS allowed
FROM hosts LEFT JOIN shops USING (retailer, locale)
