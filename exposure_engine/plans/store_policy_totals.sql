-- Checkpoint 3d policy totals over the joined portfolio, membership and policy rows.
SELECT f.db_name, f.PORTNAME,
       count(*) AS PolicyCount,
       sum(p.BLANLIMAMT)::DECIMAL(38,2) AS PolicyLimit,
       sum(p.BLANPREAMT)::DECIMAL(38,2) AS PolicyPremium,
       sum(p.UNDCOVAMT)::DECIMAL(38,2) AS Attachment,
       sum(p.BLANDEDAMT)::DECIMAL(38,2) AS PolicyDeductible
FROM edm_portfolio f
JOIN edm_portacct a ON a.db_name = f.db_name AND a.PORTINFOID = f.PORTINFOID
JOIN edm_policy p ON p.db_name = a.db_name AND p.ACCGRPID = a.ACCGRPID
WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
GROUP BY f.db_name, f.PORTNAME
