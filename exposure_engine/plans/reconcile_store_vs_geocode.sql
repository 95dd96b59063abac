-- Checkpoint 3d location totals against 3e summed over levels, base portfolios only.
WITH loc AS (
    SELECT db_name, LOCID, ACCGRPID, GeoResolutionCode,
           list_sum(list_filter(list_transform(coverages, lambda c: c.VALUEAMT), lambda x: x IS NOT NULL)) AS CovValue,
           list_sum(list_filter(list_transform(coverages, lambda c: c.LIMITAMT), lambda x: x IS NOT NULL)) AS CovLimit,
           list_sum(list_filter([EQSITEDEDAMT, HUSITEDEDAMT, TOSITEDEDAMT, FRSITEDEDAMT]
                                || list_transform(coverages, lambda c: c.DEDUCTAMT), lambda x: x IS NOT NULL)) AS Deductible
    FROM edm_location
),
base AS (
    SELECT db_name, PORTNAME FROM edm_portfolio f WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%' AND PORTINFOID = 1
),
lt AS (
    SELECT f.db_name, f.PORTNAME, count(DISTINCT l.LOCID)::DECIMAL(38,2) AS LocationCount,
           sum(l.CovLimit)::DECIMAL(38,2) AS "Limit", sum(l.CovValue)::DECIMAL(38,2) AS "Value"
    FROM edm_portfolio f
JOIN edm_portacct a ON a.db_name = f.db_name AND a.PORTINFOID = f.PORTINFOID
JOIN loc l ON l.db_name = a.db_name AND l.ACCGRPID = a.ACCGRPID
WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
    GROUP BY f.db_name, f.PORTNAME
),
geo AS (
    SELECT f.db_name, f.PORTNAME, l.GeoResolutionCode, count(DISTINCT l.LOCID) AS RiskCount,
           sum(l.CovLimit) AS TIV, sum(l.CovValue) AS TRV
    FROM edm_portfolio f
JOIN edm_portacct a ON a.db_name = f.db_name AND a.PORTINFOID = f.PORTINFOID
JOIN loc l ON l.db_name = a.db_name AND l.ACCGRPID = a.ACCGRPID
WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
    GROUP BY f.db_name, f.PORTNAME, l.GeoResolutionCode
),
gt AS (
    SELECT db_name, PORTNAME, sum(RiskCount)::DECIMAL(38,2) AS LocationCount,
           sum(TIV)::DECIMAL(38,2) AS "Limit", sum(TRV)::DECIMAL(38,2) AS "Value"
    FROM geo GROUP BY db_name, PORTNAME
),
l AS (SELECT * FROM lt WHERE (db_name, PORTNAME) IN (SELECT (db_name, PORTNAME) FROM base)),
r AS (SELECT * FROM gt WHERE (db_name, PORTNAME) IN (SELECT (db_name, PORTNAME) FROM base)),
j AS (
    SELECT coalesce(l.db_name, r.db_name) AS db_name, coalesce(l.PORTNAME, r.PORTNAME) AS PORTNAME,
           l.db_name IS NOT NULL AS has_l, r.db_name IS NOT NULL AS has_r,
           l.LocationCount AS l1, r.LocationCount AS r1, l."Limit" AS l2, r."Limit" AS r2,
           l."Value" AS l3, r."Value" AS r3
    FROM l FULL OUTER JOIN r ON l.db_name = r.db_name AND l.PORTNAME = r.PORTNAME
),
long AS (
    SELECT db_name, PORTNAME, has_l, has_r, 'LocationCount' AS measure, l1 AS left_value, r1 AS right_value FROM j
    UNION ALL SELECT db_name, PORTNAME, has_l, has_r, 'Limit', l2, r2 FROM j
    UNION ALL SELECT db_name, PORTNAME, has_l, has_r, 'Value', l3, r3 FROM j
),
rec AS (
    SELECT db_name, PORTNAME, measure, left_value, right_value,
           (right_value - left_value)::DECIMAL(38,2) AS Diff,
           CASE WHEN NOT has_l OR NOT has_r THEN 'MISSING'
                WHEN right_value - left_value = 0 THEN 'MATCH' ELSE 'MISMATCH' END AS Status
    FROM long
)
SELECT * FROM rec
