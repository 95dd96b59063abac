-- Share of each listed geocode level in a portfolio against expected +/- threshold.
WITH summary AS (
WITH loc AS (
    SELECT db_name, LOCID, ACCGRPID, GeoResolutionCode,
           list_sum(list_filter(list_transform(coverages, lambda c: c.VALUEAMT), lambda x: x IS NOT NULL)) AS CovValue,
           list_sum(list_filter(list_transform(coverages, lambda c: c.LIMITAMT), lambda x: x IS NOT NULL)) AS CovLimit,
           list_sum(list_filter([EQSITEDEDAMT, HUSITEDEDAMT, TOSITEDEDAMT, FRSITEDEDAMT]
                                || list_transform(coverages, lambda c: c.DEDUCTAMT), lambda x: x IS NOT NULL)) AS Deductible
    FROM edm_location
)
SELECT f.db_name, f.PORTNAME, l.GeoResolutionCode,
       CASE l.GeoResolutionCode
           WHEN 1 THEN 'Coordinate' WHEN 2 THEN 'Street address'
           WHEN 3 THEN 'High Resolution Postcode / Street Block' WHEN 4 THEN 'Street Name'
           WHEN 5 THEN 'Postcode' WHEN 6 THEN 'City District/ Admin4' WHEN 7 THEN 'City/Town'
           WHEN 8 THEN 'District / Municipality/Admin3' WHEN 9 THEN 'County/Admin2'
           WHEN 10 THEN 'State/Province/Admin1' ELSE 'Null' END AS GeocodeDescription,
       count(DISTINCT l.LOCID) AS RiskCount,
       sum(l.CovLimit)::DECIMAL(38,2) AS TIV,
       sum(l.CovValue)::DECIMAL(38,2) AS TRV
FROM edm_portfolio f
JOIN edm_portacct a ON a.db_name = f.db_name AND a.PORTINFOID = f.PORTINFOID
JOIN loc l ON l.db_name = a.db_name AND l.ACCGRPID = a.ACCGRPID
WHERE f.db_name LIKE '%EDM%' AND f.db_name LIKE '%202512%' AND f.db_name LIKE '%Quarterly%'
GROUP BY f.db_name, f.PORTNAME, l.GeoResolutionCode
),
totals AS (
    SELECT db_name, PORTNAME, sum(RiskCount) AS total FROM summary GROUP BY db_name, PORTNAME HAVING sum(RiskCount) > 0
),
rules(d, e, t) AS (
    VALUES ('Coordinate', 60.0, 25.0), ('Street address', 20.0, 15.0), ('Postcode', 10.0, 10.0), ('Null', 0.0, 5.0)
),
shares AS (
    SELECT t.db_name, t.PORTNAME, r.d, r.e::DOUBLE AS e, r.t::DOUBLE AS th,
           100.0 * coalesce((SELECT sum(s.RiskCount) FROM summary s
                             WHERE s.db_name = t.db_name AND s.PORTNAME = t.PORTNAME AND s.GeocodeDescription = r.d), 0)
                 / t.total AS share
    FROM totals t, rules r
)
SELECT db_name, PORTNAME, d AS GeocodeDescription, round(share, 3) AS Share,
       greatest(0.0, e - th) AS Lower, least(100.0, e + th) AS Upper,
       share BETWEEN greatest(0.0, e - th) AND least(100.0, e + th) AS Passed
FROM shares
