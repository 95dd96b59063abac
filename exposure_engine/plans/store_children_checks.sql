-- Base portfolio, membership and location presence per current database.
WITH dbs AS (
    SELECT DISTINCT db_name FROM edm_portfolio f WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
),
stats AS (
    SELECT d.db_name,
           (SELECT count(*) FROM edm_portfolio p WHERE p.db_name = d.db_name AND p.PORTINFOID = 1) AS bases,
           (SELECT count(DISTINCT a.ACCGRPID) FROM edm_portacct a
             WHERE a.db_name = d.db_name AND a.PORTINFOID = 1) AS accounts,
           (SELECT count(DISTINCT a.ACCGRPID) FROM edm_portacct a
             WHERE a.db_name = d.db_name AND a.PORTINFOID = 1
               AND NOT EXISTS (SELECT 1 FROM edm_location l WHERE l.db_name = a.db_name AND l.ACCGRPID = a.ACCGRPID))
             AS no_loc
    FROM dbs d
)
SELECT db_name, 'BUS-001' AS code, 'ERROR' AS severity, bases AS n FROM stats WHERE bases <> 1
UNION ALL SELECT db_name, 'EMPTY-PORT', 'ERROR', 0 FROM stats WHERE bases >= 1 AND accounts = 0
UNION ALL SELECT db_name, 'NO-LOC', 'ERROR', accounts FROM stats WHERE accounts > 0 AND no_loc = accounts
UNION ALL SELECT db_name, 'WARN-NOLOC', 'WARNING', no_loc FROM stats WHERE no_loc > 0
