-- Policy totals per profile and portfolio, prior period database against current.
WITH t AS (
    SELECT f.db_name, f.PORTNAME,
           count(*)::DECIMAL(38,2) AS PolicyCount,
           sum(p.BLANLIMAMT)::DECIMAL(38,2) AS PolicyLimit,
           sum(p.BLANPREAMT)::DECIMAL(38,2) AS PolicyPremium,
           sum(p.UNDCOVAMT)::DECIMAL(38,2) AS Attachment,
           sum(p.BLANDEDAMT)::DECIMAL(38,2) AS PolicyDeductible
    FROM edm_portfolio f
    JOIN edm_portacct a ON a.db_name = f.db_name AND a.PORTINFOID = f.PORTINFOID
    JOIN edm_policy p ON p.db_name = a.db_name AND p.ACCGRPID = a.ACCGRPID
    GROUP BY f.db_name, f.PORTNAME
),
l AS (SELECT substr(db_name, length('EDM_202509_Quarterly_') + 1) AS profile, * FROM t
      WHERE starts_with(db_name, 'EDM_202509_Quarterly_')),
r AS (SELECT substr(db_name, length('EDM_202512_Quarterly_') + 1) AS profile, * FROM t
      WHERE starts_with(db_name, 'EDM_202512_Quarterly_')),
j AS (
    SELECT coalesce(l.profile, r.profile) AS profile, coalesce(l.PORTNAME, r.PORTNAME) AS PORTNAME,
           l.profile IS NOT NULL AS has_l, r.profile IS NOT NULL AS has_r,
           l.PolicyCount AS l1, r.PolicyCount AS r1, l.PolicyLimit AS l2, r.PolicyLimit AS r2,
           l.PolicyPremium AS l3, r.PolicyPremium AS r3, l.Attachment AS l4, r.Attachment AS r4,
           l.PolicyDeductible AS l5, r.PolicyDeductible AS r5
    FROM l FULL OUTER JOIN r ON l.profile = r.profile AND l.PORTNAME = r.PORTNAME
),
long AS (
    SELECT profile, PORTNAME, has_l, has_r, 'PolicyCount' AS measure, l1 AS left_value, r1 AS right_value FROM j
    UNION ALL SELECT profile, PORTNAME, has_l, has_r, 'PolicyLimit', l2, r2 FROM j
    UNION ALL SELECT profile, PORTNAME, has_l, has_r, 'PolicyPremium', l3, r3 FROM j
    UNION ALL SELECT profile, PORTNAME, has_l, has_r, 'Attachment', l4, r4 FROM j
    UNION ALL SELECT profile, PORTNAME, has_l, has_r, 'PolicyDeductible', l5, r5 FROM j
)
SELECT profile, PORTNAME, measure, left_value, right_value,
       (right_value - left_value)::DECIMAL(38,2) AS Diff,
       CASE WHEN NOT has_l OR NOT has_r THEN 'MISSING'
            WHEN right_value - left_value = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS Status
FROM long
