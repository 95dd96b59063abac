-- Checkpoint 3d deductibles: site deductibles of four perils plus coverage deductibles per joined location.
WITH loc AS (
    SELECT db_name, LOCID, ACCGRPID, GeoResolutionCode,
           list_sum(list_filter(list_transform(coverages, lambda c: c.VALUEAMT), lambda x: x IS NOT NULL)) AS CovValue,
           list_sum(list_filter(list_transform(coverages, lambda c: c.LIMITAMT), lambda x: x IS NOT NULL)) AS CovLimit,
           list_sum(list_filter([EQSITEDEDAMT, HUSITEDEDAMT, TOSITEDEDAMT, FRSITEDEDAMT]
                                || list_transform(coverages, lambda c: c.DEDUCTAMT), lambda x: x IS NOT NULL)) AS Deductible
    FROM edm_location
)
SELECT f.db_name, f.PORTNAME, sum(l.Deductible)::DECIMAL(38,2) AS LocationDeductible
FROM edm_portfolio f
JOIN edm_portacct a ON a.db_name = f.db_name AND a.PORTINFOID = f.PORTINFOID
JOIN loc l ON l.db_name = a.db_name AND l.ACCGRPID = a.ACCGRPID
WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
GROUP BY f.db_name, f.PORTNAME
