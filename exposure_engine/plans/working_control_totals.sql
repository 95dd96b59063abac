-- Checkpoint 3a of the non-flood profiles, per (profile, ExposureGroup).
WITH w AS (
    SELECT *,
           lower(trim(State)) AS st,
           lower(trim(State)) NOT IN ('pr', 'vi', 'gu') AS us,
           lower(trim(State)) IN ('pr', 'vi') AS cb
    FROM exposure_working
),
p AS (
    SELECT 'USEQ' AS profile, 'EQ' AS peril, * FROM w WHERE us AND lower(trim(EQModeled)) = 'y'
    UNION ALL SELECT 'USFF', 'FF', * FROM w WHERE us AND lower(trim(FFModeled)) = 'y'
    UNION ALL SELECT 'USWF', 'FF', * FROM w WHERE us AND lower(trim(FFModeled)) = 'y'
    UNION ALL SELECT 'USOW', 'TH', * FROM w WHERE us AND lower(trim(THModeled)) = 'y'
    UNION ALL SELECT 'USHU_Leak', 'HU', * FROM w
        WHERE us AND lower(trim(HUModeled)) = 'y' AND lower(trim(Flood_Flag_Total)) = 'n'
    UNION ALL SELECT 'USHU_Full', 'HU', * FROM w
        WHERE us AND lower(trim(HUModeled)) = 'y' AND lower(trim(Flood_Flag_Total)) = 'y'
    UNION ALL SELECT 'CBEQ', 'EQ', * FROM w WHERE cb AND lower(trim(EQModeled)) = 'y'
    UNION ALL SELECT 'CBHU', 'HU', * FROM w WHERE cb AND lower(trim(HUModeled)) = 'y'
),
labelled AS (
    SELECT p.*, p.ClientName AS label FROM p
    WHERE us AND lower(trim(Main_BU)) = 'clay'
    UNION ALL
    SELECT p.*, g.Product_group AS label
    FROM p JOIN product_group_lookup g ON lower(trim(p.Product_Group_ROE)) = lower(trim(g.product_group_roe))
    WHERE NOT (us AND coalesce(lower(trim(Main_BU)) = 'clay', false))
),
terms AS (
    SELECT profile, profile || '_' || label AS ExposureGroup, PolicyPremium, PolicyLimit, Gross_Exposed_Limit,
        CovAValue + CovBValue + CovCValue + CovDValue AS trv,
        CASE peril
            WHEN 'EQ' THEN (CASE WHEN CovAlimit_EQ = 0 THEN CovALimit ELSE CovAlimit_EQ END)
                         + (CASE WHEN CovBlimit_EQ = 0 THEN CovBLimit ELSE CovBlimit_EQ END)
                         + (CASE WHEN CovClimit_EQ = 0 THEN CovCLimit ELSE CovClimit_EQ END)
                         + (CASE WHEN CovDlimit_EQ = 0 THEN CovDLimit ELSE CovDlimit_EQ END)
            WHEN 'FF' THEN (CASE WHEN CovAlimit_FF = 0 THEN CovALimit ELSE CovAlimit_FF END)
                         + (CASE WHEN CovBlimit_FF = 0 THEN CovBLimit ELSE CovBlimit_FF END)
                         + (CASE WHEN CovClimit_FF = 0 THEN CovCLimit ELSE CovClimit_FF END)
                         + (CASE WHEN CovDlimit_FF = 0 THEN CovDLimit ELSE CovDlimit_FF END)
            WHEN 'TH' THEN (CASE WHEN CovAlimit_TH = 0 THEN CovALimit ELSE CovAlimit_TH END)
                         + (CASE WHEN CovBlimit_TH = 0 THEN CovBLimit ELSE CovBlimit_TH END)
                         + (CASE WHEN CovClimit_TH = 0 THEN CovCLimit ELSE CovClimit_TH END)
                         + (CASE WHEN CovDlimit_TH = 0 THEN CovDLimit ELSE CovDlimit_TH END)
            ELSE (CASE WHEN CovAlimit_HU = 0 THEN CovALimit ELSE CovAlimit_HU END)
               + (CASE WHEN CovBlimit_HU = 0 THEN CovBLimit ELSE CovBlimit_HU END)
               + (CASE WHEN CovClimit_HU = 0 THEN CovCLimit ELSE CovClimit_HU END)
               + (CASE WHEN CovDlimit_HU = 0 THEN CovDLimit ELSE CovDlimit_HU END)
        END AS lim,
        CASE peril
            WHEN 'EQ' THEN CASE WHEN EQDed_CovA + EQDed_CovB + EQDed_CovC + EQDed_CovD = 0
                                THEN EarthquakeDeductible ELSE EQDed_CovA + EQDed_CovB + EQDed_CovC + EQDed_CovD END
            WHEN 'FF' THEN CASE WHEN FFDed_CovA + FFDed_CovB + FFDed_CovC + FFDed_CovD = 0
                                THEN FireFollowingDeductible ELSE FFDed_CovA + FFDed_CovB + FFDed_CovC + FFDed_CovD END
            WHEN 'TH' THEN CASE WHEN THDed_CovA + THDed_CovB + THDed_CovC + THDed_CovD = 0
                                THEN TornadoHailDeductible ELSE THDed_CovA + THDed_CovB + THDed_CovC + THDed_CovD END
            ELSE CASE WHEN HUDed_CovA + HUDed_CovB + HUDed_CovC + HUDed_CovD = 0
                      THEN HurricaneDeductible ELSE HUDed_CovA + HUDed_CovB + HUDed_CovC + HUDed_CovD END
        END AS ded
    FROM labelled
)
SELECT profile, ExposureGroup,
       sum(PolicyPremium)::DECIMAL(38,2) AS PolicyPremium,
       sum(PolicyLimit)::DECIMAL(38,2) AS PolicyLimit,
       sum(Gross_Exposed_Limit)::DECIMAL(38,2) AS GrossExposedLimit,
       count(*) AS LocationCount,
       sum(trv)::DECIMAL(38,2) AS TotalReplacementValue,
       sum(lim)::DECIMAL(38,2) AS LocationLimit,
       sum(ded)::DECIMAL(38,2) AS LocationDeductible
FROM terms
GROUP BY profile, ExposureGroup
