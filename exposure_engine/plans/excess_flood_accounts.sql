-- Excess flood accounts, one per association.
SELECT a.AssociationAcctNum AS ACCNTNUM, a.AssociationName AS ACCNTNAME,
       sum(w.PolicyLimit)::DECIMAL(28,2) AS BLANLIMAMT,
       sum(w.PolicyPremium)::DECIMAL(28,2) AS BLANPREAMT,
       min(w.EffectiveDate) AS INCEPTDATE,
       max(w.ExpirationDate) AS EXPIREDATE,
       0::DECIMAL(18,2) AS BLANDEDAMT,
       count(*) AS LOCATIONS
FROM exposure_working w JOIN association_lookup a ON a.AssociationName = w.AssociationName
WHERE trim(w.ProductType) IN ('EF', 'EG')
GROUP BY a.AssociationAcctNum, a.AssociationName
