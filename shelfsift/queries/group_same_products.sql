WITH RECURSIVE coded AS (
    SELECT retailer, url, ean, row_number() OVER (ORDER BY retailer, url) AS id,
           upper(replace(list_filter(string_split(name, ' '), lambda word:
               regexp_full_match(word, '[A-Za-z0-9-]+')
               AND regexp_matches(word, '[A-Za-z]')
               AND len(regexp_extract_all(word, '[0-9]')) >= 4)[1], '-', '')) AS model_code
    FROM products
), pairs AS (
    SELECT id AS a, min(id) OVER (PARTITION BY retailer, ean) AS b FROM coded WHERE ean <> ''
    UNION
    SELECT id, min(id) OVER (PARTITION BY model_code) FROM coded WHERE model_code IS NOT NULL
    UNION
    SELECT least(a.id, b.id), greatest(a.id, b.id)
    FROM match_labels
    JOIN coded a ON a.retailer = retailer_a AND a.url = url_a
    JOIN coded b ON b.retailer = retailer_b AND b.url = url_b
    GROUP BY ALL
    HAVING last(is_same ORDER BY labelled_at, label_id)
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reached (id, origin) AS (
    SELECT id, id FROM coded
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
), members AS (
    SELECT retailer, url, min(origin) AS origin FROM reached JOIN coded USING (id) GROUP BY ALL
)
SELECT m.retailer, m.url, lowest.retailer AS group_retailer, lowest.url AS group_url,
       count(*) OVER (PARTITION BY origin) AS group_size,
       count(DISTINCT m.retailer) OVER (PARTITION BY origin) AS n_shops
FROM members m JOIN coded lowest ON lowest.id = origin
