SELECT nullif(regexp_replace(line_text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS url,
       min(line_no) AS first_line, count(*) AS n_lines
FROM url_lines
WHERE url IS NOT NULL
GROUP BY ALL
