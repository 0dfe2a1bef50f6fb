SELECT sha256(image_bytes) AS sha256, octet_length(image_bytes) AS n_bytes,
       count(DISTINCT image_url) AS n_urls, min(image_url) AS example_url
FROM images
WHERE octet_length(image_bytes) > 0
GROUP BY image_bytes
HAVING n_urls >= 2
