WITH db AS (
    SELECT DISTINCT db_name, split_part(db_name, 'Quarterly_', -1) AS profile FROM edm_portfolio
    WHERE contains(db_name, 'EDM') AND contains(db_name, '202512') AND contains(db_name, 'Quarterly') AND NOT contains(db_name, 'USFL')
),
working AS (
    SELECT DISTINCT ON (LocationID) *, lower(trim(State)) AS st, lower(trim(EQModeled)) = 'y' AS eq, lower(trim(FFModeled)) = 'y' AS ff, lower(trim(THModeled)) = 'y' AS th,
           lower(trim(HUModeled)) = 'y' AS hu, lower(trim(Flood_Flag_Total)) AS flood
    FROM exposure_working
),
expected AS (
    SELECT db.db_name, w.LocationID, coalesce(w.PolicyLimit, 0)::decimal(38, 2) AS lim, coalesce(w.PolicyPremium, 0)::decimal(38, 2) AS prem
    FROM db JOIN working w ON CASE db.profile
        WHEN 'USEQ' THEN st NOT IN ('pr', 'vi', 'gu') AND eq WHEN 'USFF' THEN st NOT IN ('pr', 'vi', 'gu') AND ff WHEN 'USWF' THEN st NOT IN ('pr', 'vi', 'gu') AND ff
        WHEN 'USOW' THEN st NOT IN ('pr', 'vi', 'gu') AND th WHEN 'USHU_Leak' THEN st NOT IN ('pr', 'vi', 'gu') AND hu AND flood = 'n'
        WHEN 'USHU_Full' THEN st NOT IN ('pr', 'vi', 'gu') AND hu AND flood = 'y' WHEN 'CBEQ' THEN st IN ('pr', 'vi') AND eq WHEN 'CBHU' THEN st IN ('pr', 'vi') AND hu END
),
found AS (
    SELECT a.db_name, a.ACCGRPNUM AS LocationID, coalesce(sum(p.BLANLIMAMT), 0)::decimal(38, 2) AS lim, coalesce(sum(p.BLANPREAMT), 0)::decimal(38, 2) AS prem
    FROM edm_account a
    LEFT JOIN edm_policy p ON p.db_name = a.db_name AND p.ACCGRPID = a.ACCGRPID
    WHERE (a.db_name, a.ACCGRPID) IN (SELECT (db_name, ACCGRPID) FROM edm_portacct WHERE PORTINFOID = 1)
      AND a.db_name IN (SELECT db_name FROM db WHERE profile IN ('USEQ', 'USFF', 'USWF', 'USOW', 'USHU_Leak', 'USHU_Full', 'CBEQ', 'CBHU'))
    GROUP BY ALL
)
SELECT coalesce(e.db_name, f.db_name) AS db_name, coalesce(e.LocationID, f.LocationID) AS LocationID,
       CASE WHEN f.db_name IS NULL THEN 'missing' WHEN e.db_name IS NULL THEN 'extra' ELSE 'changed' END AS kind,
       e.lim AS expected_limit, f.lim AS found_limit, e.prem AS expected_premium, f.prem AS found_premium
FROM expected e FULL JOIN found f ON f.db_name = e.db_name AND f.LocationID = e.LocationID
WHERE e.db_name IS NULL OR f.db_name IS NULL OR e.lim <> f.lim OR e.prem <> f.prem
