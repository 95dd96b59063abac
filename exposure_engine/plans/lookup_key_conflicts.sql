-- Lookup keys listed more than once.
SELECT 'product_group_lookup' AS tbl, product_group_roe AS "key", count(*) AS "rows",
       count(DISTINCT Product_group) AS "values", count(DISTINCT Product_group) > 1 AS conflict
FROM product_group_lookup GROUP BY product_group_roe HAVING count(*) > 1
UNION ALL
SELECT 'association_lookup', AssociationName, count(*), count(DISTINCT AssociationAcctNum),
       count(DISTINCT AssociationAcctNum) > 1
FROM association_lookup GROUP BY AssociationName HAVING count(*) > 1
