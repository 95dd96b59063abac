-- Missing, extra and changed events of each accepted pair and perspective.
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
),
pairs AS (
    SELECT DISTINCT baseline_id, candidate_id FROM parsed
    WHERE baseline_id IS NOT NULL AND candidate_id IS NOT NULL
),
latest AS (
    SELECT * FROM event_losses
    QUALIFY row_number() OVER (PARTITION BY analysis_id, perspective, eventId ORDER BY seq DESC) = 1
),
b AS (SELECT p.baseline_id, p.candidate_id, l.* FROM pairs p JOIN latest l ON l.analysis_id = p.baseline_id),
c AS (SELECT p.baseline_id, p.candidate_id, l.* FROM pairs p JOIN latest l ON l.analysis_id = p.candidate_id),
bb AS (SELECT * FROM b), cc AS (SELECT * FROM c),
j AS (
    SELECT coalesce(b.baseline_id, c.baseline_id) AS baseline_id,
           coalesce(b.candidate_id, c.candidate_id) AS candidate_id,
           coalesce(b.perspective, c.perspective) AS perspective,
           coalesce(b.eventId, c.eventId) AS eventId,
           b.eventId IS NOT NULL AS has_b, c.eventId IS NOT NULL AS has_c,
           b.sourceId AS b_sourceId, c.sourceId AS c_sourceId,
           b.positionValue AS b_positionValue, c.positionValue AS c_positionValue,
           b.stdDevI AS b_stdDevI, c.stdDevI AS c_stdDevI, b.stdDevC AS b_stdDevC, c.stdDevC AS c_stdDevC,
           b.expValue AS b_expValue, c.expValue AS c_expValue, b.rate AS b_rate, c.rate AS c_rate,
           b.oepWUC AS b_oepWUC, c.oepWUC AS c_oepWUC, b.peril AS b_peril, c.peril AS c_peril,
           b.region AS b_region, c.region AS c_region
    FROM bb b FULL OUTER JOIN cc c
      ON b.baseline_id = c.baseline_id AND b.candidate_id = c.candidate_id
     AND b.perspective = c.perspective AND b.eventId = c.eventId
),
fields AS (
    SELECT j.*, f.field, f.bv, f.cv, f.is_num
    FROM j, (
        SELECT 'sourceId' AS field, b_sourceId::DOUBLE AS bv, c_sourceId::DOUBLE AS cv, true AS is_num,
               b_sourceId::VARCHAR AS bt, c_sourceId::VARCHAR AS ct
        UNION ALL SELECT 'positionValue', b_positionValue, c_positionValue, true, NULL, NULL
        UNION ALL SELECT 'stdDevI', b_stdDevI, c_stdDevI, true, NULL, NULL
        UNION ALL SELECT 'stdDevC', b_stdDevC, c_stdDevC, true, NULL, NULL
        UNION ALL SELECT 'expValue', b_expValue, c_expValue, true, NULL, NULL
        UNION ALL SELECT 'rate', b_rate, c_rate, true, NULL, NULL
        UNION ALL SELECT 'oepWUC', b_oepWUC, c_oepWUC, true, NULL, NULL
        UNION ALL SELECT 'peril', NULL, NULL, false, b_peril, c_peril
        UNION ALL SELECT 'region', NULL, NULL, false, b_region, c_region
    ) f
    WHERE has_b AND has_c
),
diffs AS (
    SELECT baseline_id, candidate_id, perspective, eventId, 'missing' AS kind, NULL::VARCHAR AS field,
           NULL::VARCHAR AS baseline_value, NULL::VARCHAR AS candidate_value,
           NULL::DOUBLE AS baseline_num, NULL::DOUBLE AS candidate_num
    FROM j WHERE has_b AND NOT has_c
    UNION ALL
    SELECT baseline_id, candidate_id, perspective, eventId, 'extra', NULL, NULL, NULL, NULL, NULL
    FROM j WHERE has_c AND NOT has_b
    UNION ALL
    SELECT baseline_id, candidate_id, perspective, eventId, 'changed', field,
           CASE WHEN field = 'sourceId' THEN b_sourceId::VARCHAR WHEN is_num THEN bv::VARCHAR
                WHEN field = 'peril' THEN b_peril ELSE b_region END,
           CASE WHEN field = 'sourceId' THEN c_sourceId::VARCHAR WHEN is_num THEN cv::VARCHAR
                WHEN field = 'peril' THEN c_peril ELSE c_region END,
           CASE WHEN is_num THEN bv END, CASE WHEN is_num THEN cv END
    FROM fields
    WHERE CASE
        WHEN NOT is_num THEN (CASE WHEN field = 'peril' THEN b_peril IS DISTINCT FROM c_peril
                                   ELSE b_region IS DISTINCT FROM c_region END)
        WHEN bv IS NULL AND cv IS NULL THEN false
        WHEN bv IS NULL OR cv IS NULL THEN true
        WHEN abs(bv) < 1 AND abs(cv) < 1 THEN NOT (abs(bv - cv) <= 1e-4 * greatest(abs(bv), abs(cv)))
        ELSE NOT (abs(round_even(bv, 2) - round_even(cv, 2)) <= 100)
    END
)
SELECT baseline_id, candidate_id, perspective, eventId, kind, field, baseline_value, candidate_value FROM diffs
