-- New sub-portfolio memberships with their ids.
WITH dbs AS (
    SELECT DISTINCT db_name FROM edm_portfolio
    WHERE db_name LIKE '%EDM%' AND db_name LIKE '%202512%' AND db_name LIKE '%Quarterly%'
),
cand AS (
    SELECT DISTINCT a.db_name, a.ACCGRPID FROM edm_portacct a JOIN dbs USING (db_name)
    WHERE a.PORTINFOID = 1
      AND EXISTS (SELECT 1 FROM edm_location l WHERE l.db_name = a.db_name AND l.ACCGRPID = a.ACCGRPID)
),
acct AS (
    SELECT c.db_name, c.ACCGRPID, lower(trim(x.USERTXT1)) AS t1, lower(trim(x.USERTXT2)) AS t2,
           EXISTS (SELECT 1 FROM edm_policy p WHERE p.db_name = c.db_name AND p.ACCGRPID = c.ACCGRPID
                   AND lower(trim(p.USERIDTXT1)) LIKE '%client a%') AS client_a,
           EXISTS (SELECT 1 FROM edm_policy p WHERE p.db_name = c.db_name AND p.ACCGRPID = c.ACCGRPID
                   AND lower(trim(p.USERIDTXT1)) LIKE '%client b%') AS client_b
    FROM cand c JOIN edm_account x ON x.db_name = c.db_name AND x.ACCGRPID = c.ACCGRPID
),
rules(pos, rule) AS (
    VALUES (1, 'Mobile'), (2, 'Renters'), (3, 'Condo'), (4, 'Choice'), (5, 'Other'), (6, 'Client_A'), (7, 'Client_B')
),
matched AS (
    SELECT db_name, ACCGRPID, 1 AS pos FROM acct WHERE t1 LIKE '%mobile%'
    UNION ALL SELECT db_name, ACCGRPID, 2 FROM acct WHERE t1 LIKE '%renter%'
    UNION ALL SELECT db_name, ACCGRPID, 3 FROM acct WHERE t1 LIKE '%condo%'
    UNION ALL SELECT db_name, ACCGRPID, 4 FROM acct WHERE t1 LIKE '%choice%'
    UNION ALL SELECT db_name, ACCGRPID, 5 FROM acct WHERE t1 LIKE '%other%' AND t2 NOT LIKE '%clay%'
    UNION ALL SELECT db_name, ACCGRPID, 6 FROM acct WHERE t2 LIKE '%clay%' AND client_a
    UNION ALL SELECT db_name, ACCGRPID, 7 FROM acct WHERE t2 LIKE '%clay%' AND client_b
),
ports AS (
    SELECT d.db_name, r.pos, (SELECT max(PORTINFOID) FROM edm_portfolio p WHERE p.db_name = d.db_name) + r.pos AS PORTINFOID,
           substr(d.db_name, length('EDM_202512_Quarterly_') + 1) || '_' || r.rule AS PORTNAME
    FROM dbs d, rules r
),
members AS (
    SELECT m.db_name, p.PORTINFOID, p.PORTNAME,
           coalesce((SELECT max(PORTACCTID) FROM edm_portacct a WHERE a.db_name = m.db_name), 0)
             + row_number() OVER (PARTITION BY m.db_name ORDER BY m.pos, m.ACCGRPID) AS PORTACCTID,
           m.ACCGRPID, m.pos
    FROM matched m JOIN ports p ON p.db_name = m.db_name AND p.pos = m.pos
)
SELECT db_name, PORTINFOID, PORTNAME, PORTACCTID, ACCGRPID FROM members
