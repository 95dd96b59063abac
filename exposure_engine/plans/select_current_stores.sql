-- Databases of period 202512 and cycle Quarterly with their flood flag and portfolio count.
SELECT db_name, db_name LIKE '%USFL%' AS is_flood, count(*) AS portfolios
FROM edm_portfolio f
WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
GROUP BY db_name
