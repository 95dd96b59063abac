-- Parsed and validated baseline/candidate pairs, every input row kept.
WITH raw AS (
    SELECT row_id,
           trim(production_app_analysis_id, ' ' || chr(9)) AS b,
           trim(test_app_analysis_id, ' ' || chr(9)) AS c,
           trim(test_analysis_name, ' ' || chr(9)) AS n
    FROM analysis_pairs
),
parsed AS (
    SELECT row_id,
           CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS baseline_id,
           CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS candidate_id,
           CASE WHEN n <> '' THEN n END AS name,
           coalesce(b, '') = '' OR coalesce(c, '') = '' AS blank
    FROM raw
)
SELECT row_id, baseline_id, candidate_id, name,
       baseline_id IS NOT NULL AND candidate_id IS NOT NULL AS accepted,
       CASE WHEN baseline_id IS NOT NULL AND candidate_id IS NOT NULL THEN NULL
            WHEN blank THEN 'missing' ELSE 'not_integer' END AS reason
FROM parsed
