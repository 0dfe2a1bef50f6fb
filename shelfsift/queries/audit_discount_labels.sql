WITH claims AS (
    SELECT DISTINCT update_id, retailer, locale, run_id,
           TRY_CAST(regexp_extract(discount, '([0-9]+) *%', 1) AS DOUBLE) AS claim,
           CASE WHEN price > 0 AND price < old_price THEN
               CAST(10000 * (old_price - price)::DECIMAL(38, 2) AS HUGEINT)
               // CAST(100 * old_price::DECIMAL(38, 2) AS HUGEINT)
           END AS actual
    FROM price_updates
)
SELECT retailer, locale, run_id,
       count(claim) AS n_claims,
       count(claim) FILTER (actual IS NULL) AS n_baseless,
       count(*) FILTER (claim > actual + 1) AS n_overstated,
       count(*) FILTER (claim < actual - 1) AS n_understated,
       count(*) FILTER (claim BETWEEN actual - 1 AND actual + 1) AS n_right
FROM claims
GROUP BY ALL
