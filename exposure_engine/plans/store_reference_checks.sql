-- Store rows whose parent reference is missing in the same database.
SELECT db_name, 'edm_portacct' AS tbl, PORTACCTID AS row_key, 'ACCGRPID' AS col, 'REF-001' AS code, ACCGRPID AS value
FROM edm_portacct c
WHERE NOT EXISTS (SELECT 1 FROM edm_account p WHERE p.db_name = c.db_name AND p.ACCGRPID = c.ACCGRPID)
UNION ALL
SELECT db_name, 'edm_portacct', PORTACCTID, 'PORTINFOID', 'REF-001', PORTINFOID
FROM edm_portacct c
WHERE NOT EXISTS (SELECT 1 FROM edm_portfolio p WHERE p.db_name = c.db_name AND p.PORTINFOID = c.PORTINFOID)
UNION ALL
SELECT db_name, 'edm_policy', POLICYID, 'ACCGRPID', 'REF-001', ACCGRPID
FROM edm_policy c
WHERE NOT EXISTS (SELECT 1 FROM edm_account p WHERE p.db_name = c.db_name AND p.ACCGRPID = c.ACCGRPID)
UNION ALL
SELECT db_name, 'edm_location', LOCID, 'ACCGRPID', 'REF-001', ACCGRPID
FROM edm_location c
WHERE NOT EXISTS (SELECT 1 FROM edm_account p WHERE p.db_name = c.db_name AND p.ACCGRPID = c.ACCGRPID)
