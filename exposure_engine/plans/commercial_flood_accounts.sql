-- Commercial flood accounts per association and flood terms.
WITH r AS (
    SELECT w.*, a.AssociationAcctNum
    FROM exposure_working w JOIN association_lookup a ON a.AssociationName = w.AssociationName
    WHERE trim(w.ProductType) = 'FB'
),
g AS (
    SELECT AssociationAcctNum, AssociationName, BLANKET_LIMIT_TYPE, SEPERATE_BLANKET_BUILDING_AND_CONTENT,
           BLANKET_DED_TYPE, SUBLIMIT_TYPE,
           max(Blanket_Combined_Limit) AS mc, sum(PolicyLimit) AS sl, max(Blanket_Building_Limit) AS mb,
           max(Blanket_Content_Limit) AS mcon, max(FloodDeductible) AS md, max(Sublimit) AS ms,
           sum(PolicyPremium) AS prem, min(EffectiveDate) AS INCEPTDATE, max(ExpirationDate) AS EXPIREDATE
    FROM r
    GROUP BY ALL
)
SELECT AssociationAcctNum AS ACCNTNUM, AssociationName AS ACCNTNAME, BLANKET_LIMIT_TYPE,
       SEPERATE_BLANKET_BUILDING_AND_CONTENT, BLANKET_DED_TYPE, SUBLIMIT_TYPE,
       (CASE WHEN BLANKET_LIMIT_TYPE IN ('Policy Level Per Occurrence', 'Annual Aggregate')
                  AND SEPERATE_BLANKET_BUILDING_AND_CONTENT = 'Y' THEN 0
             WHEN BLANKET_LIMIT_TYPE IN ('Policy Level Per Occurrence', 'Annual Aggregate')
                  AND SEPERATE_BLANKET_BUILDING_AND_CONTENT = 'N' THEN mc
             WHEN BLANKET_LIMIT_TYPE IS NULL OR BLANKET_LIMIT_TYPE = '' THEN sl
             ELSE 0 END)::DECIMAL(28,2) AS BLANLIMAMT,
       (CASE WHEN BLANKET_LIMIT_TYPE IN ('Policy Level Per Occurrence', 'Annual Aggregate')
                  AND SEPERATE_BLANKET_BUILDING_AND_CONTENT = 'Y' THEN mb ELSE 0 END)::DECIMAL(18,2) AS BLANBLDGLIM,
       (CASE WHEN BLANKET_LIMIT_TYPE IN ('Policy Level Per Occurrence', 'Annual Aggregate')
                  AND SEPERATE_BLANKET_BUILDING_AND_CONTENT = 'Y' THEN mcon ELSE 0 END)::DECIMAL(18,2) AS BLANCONLIM,
       (CASE WHEN BLANKET_DED_TYPE = 'Per Occurrence' THEN md ELSE 0 END)::DECIMAL(18,2) AS BLANDEDAMT,
       (CASE WHEN SUBLIMIT_TYPE = 'Policy Level Per Occurrence' THEN ms END)::DECIMAL(18,2) AS COND1LIMIT,
       prem::DECIMAL(28,2) AS BLANPREAMT, INCEPTDATE, EXPIREDATE
FROM g
