-- Checkpoint 3a of excess flood: a single row.
SELECT 'USFL_Excess' AS ExposureGroup,
       sum(PolicyPremium)::DECIMAL(38,2) AS PolicyPremium,
       sum(PolicyLimit)::DECIMAL(38,2) AS PolicyLimit,
       sum(Gross_Exposed_Limit)::DECIMAL(38,2) AS GrossExposedLimit,
       count(*) AS LocationCount,
       sum(CovAValue + CovBValue + CovCValue + CovDValue)::DECIMAL(38,2) AS TotalReplacementValue,
       sum(FloodAttachmentPoint_CovA + FloodAttachmentPoint_CovC)::DECIMAL(38,2) AS LocationDeductible
FROM exposure_working
WHERE trim(ProductType) IN ('EF', 'EG')
