WITH chosen AS (
    SELECT * FROM shops
    WHERE locale IN ('ar', 'en')
    QUALIFY locale = min(locale) OVER (PARTITION BY retailer)
), categories AS (
    SELECT *, unnest(list_distinct(start_categories)) AS category FROM chosen
)
SELECT retailer, locale, 'site' AS entry, 'GET' AS http_method, start_url AS url,
       NULL::VARCHAR AS request_body
FROM chosen WHERE coalesce(len(start_categories), 0) = 0
UNION ALL
SELECT retailer, locale, 'site', 'GET', start_url || category, NULL
FROM categories WHERE category IS DISTINCT FROM post_category
UNION ALL
SELECT retailer, locale, 'site', 'POST', search_url,
       '{"brand":[],"category":["' || category || '"],"f":{},"filterKey":[],"limit":"50",'
           || '"page":"1","sort":{"by":"popularity","dir":"desc"}}'
FROM categories WHERE category = post_category
UNION ALL
SELECT retailer, locale, 'listing', 'GET', listing_page, NULL
FROM chosen WHERE listing_page IS NOT NULL
