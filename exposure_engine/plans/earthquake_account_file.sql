-- US earthquake account file columns, one row per qualifying working row.
SELECT
    LocationID AS ACCNTNUM,
    Product_Group_ROE AS ACCNTNAME,
    PolicyNumber AS BRANCHNAME,
    LocationID AS POLICYNUM,
    CASE WHEN BusinessUnit = 'Lend' THEN 'Lend' WHEN BusinessUnit = 'Prop' THEN 'Prop' ELSE 'LOB' END AS LOBNAME,
    EffectiveDate AS INCEPTDATE,
    ExpirationDate AS EXPIREDATE,
    PolicyLimit AS PARTOF,
    PolicyLimit AS BLANLIMAMT,
    PolicyPremium AS BLANPREAMT,
    EQ_Bucket AS USERDEF1,
    FHCFIndicator AS USERDEF2,
    QS_Indicator AS USERDEF3,
    ProductType AS USERDEF4,
    QEM_Product_Group AS USERTXT1,
    BusinessUnit AS USERTXT2,
    CASE WHEN BusinessUnit = 'Clay' THEN ClientName ELSE AccountNumber END AS POLICYUSERTXT1,
    GroupedLOB AS POLICYUSERTXT2,
    NetLegalEntity AS POLICYUSERTXT3,
    LegalEntity AS POLICYUSERTXT4
FROM exposure_working
WHERE lower(trim(State)) NOT IN ('pr', 'vi', 'gu')
  AND lower(trim(EQModeled)) = 'y'
