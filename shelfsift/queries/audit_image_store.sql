WITH named AS (
    SELECT image_path, count(*) AS n_products FROM products WHERE image_path <> '' GROUP BY ALL
)
SELECT image_path, 'missing' AS problem, n_products, NULL::BIGINT AS n_bytes
FROM named ANTI JOIN image_files USING (image_path)
UNION ALL
SELECT image_path, 'orphan', 0, n_bytes FROM image_files ANTI JOIN named USING (image_path)
UNION ALL
SELECT image_path, 'empty', n_products, n_bytes
FROM named JOIN image_files USING (image_path)
WHERE n_bytes = 0
