-- US earthquake location terms, one row per qualifying working row.
SELECT
    LocationID AS ACCNTNUM,
    LocationID AS LOCNUM,
    CASE WHEN GeocodingLevel IS NULL OR GeocodingLevel IN ('Zipcode Level', 'UW_Spectrum_Zipcode Level')
         THEN 0.0 ELSE Latitude END AS Latitude,
    CASE WHEN GeocodingLevel IS NULL OR GeocodingLevel IN ('Zipcode Level', 'UW_Spectrum_Zipcode Level')
         THEN 0.0 ELSE Longitude END AS Longitude,
    CASE WHEN Model_YearBuilt IS NULL THEN NULL
         WHEN Model_YearBuilt = '0' OR rtrim(Model_YearBuilt) <= '1800' THEN '12/31/9999'
         ELSE '12/31/' || Model_YearBuilt END AS YEARBUILT,
    'USA' AS CNTRYCODE,
    ConstCode_EQ AS BLDGCLASS,
    OccType AS OCCTYPE,
    Model_NumberofStories AS NUMSTORIES,
    CovAValue AS EQCV4VAL, CovBValue AS EQCV5VAL, CovCValue AS EQCV6VAL, CovDValue AS EQCV7VAL,
    CovAlimit_EQ AS EQCV4LIMIT, CovBlimit_EQ AS EQCV5LIMIT, CovClimit_EQ AS EQCV6LIMIT, CovDlimit_EQ AS EQCV7LIMIT,
    CASE WHEN s = 0 THEN 0 ELSE EQDed_CovA END::DECIMAL(18,2) AS EQCV4DED,
    CASE WHEN s = 0 THEN 0 ELSE EQDed_CovB END::DECIMAL(18,2) AS EQCV5DED,
    CASE WHEN s = 0 THEN 0 ELSE EQDed_CovC END::DECIMAL(18,2) AS EQCV6DED,
    CASE WHEN s = 0 THEN 0 ELSE EQDed_CovD END::DECIMAL(18,2) AS EQCV7DED,
    CASE WHEN s = 0 THEN EarthquakeDeductible ELSE 0 END::DECIMAL(18,2) AS EQSITEDED
FROM (
    SELECT *, EQDed_CovA + EQDed_CovB + EQDed_CovC + EQDed_CovD AS s
    FROM exposure_working
    WHERE lower(trim(State)) NOT IN ('pr', 'vi', 'gu')
      AND lower(trim(EQModeled)) = 'y'
)
