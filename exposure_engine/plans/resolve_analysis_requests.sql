WITH request AS (
    SELECT a.*,
           (SELECT min(entity_id) FROM platform_catalogue WHERE entity_type = 'model_profile' AND name = a.model_profile) AS model_id,
           (SELECT min(entity_id) FROM platform_catalogue WHERE entity_type = 'output_profile' AND name = a.output_profile) AS output_id
    FROM config_rows a WHERE a.sheet = 'analysis'
),
scheme AS (
    SELECT r.cycle_id, r.row_num, min(s.entity_id) AS scheme_id
    FROM request r
    JOIN platform_catalogue m ON m.entity_id = r.model_id
    JOIN platform_catalogue s ON s.entity_type = 'rate_scheme' AND s.name = r.rate_scheme
         AND (m.peril IS NULL OR s.peril = m.peril) AND (m.region IS NULL OR s.region = m.region)
    GROUP BY ALL
),
named AS (
    SELECT cycle_id, row_num, min(place) AS place, name
    FROM (
        SELECT cycle_id, row_num, unnest([1, 2, 3, 4, 5]) AS place, unnest([treaty_1, treaty_2, treaty_3, treaty_4, treaty_5]) AS name FROM request
    )
    WHERE name <> '' GROUP BY ALL
),
treaty AS (
    SELECT n.cycle_id, n.row_num, n.place, count(t.row_num) AS found, min(t.row_num) AS treaty_row
    FROM named n LEFT JOIN config_rows t ON t.sheet = 'treaty' AND t.cycle_id = n.cycle_id AND t.treaty_name = n.name
    GROUP BY ALL
),
treaties AS (
    SELECT cycle_id, row_num, list(treaty_row ORDER BY place) AS treaty_rows, string_agg('treaty_' || place, ',' ORDER BY place) FILTER (found <> 1) AS lacking
    FROM treaty GROUP BY ALL
),
judged AS (
    SELECT r.cycle_id, r.row_num, r.model_id, r.output_id, s.scheme_id, coalesce(t.treaty_rows, []) AS treaty_rows,
           nullif(concat_ws(',', CASE WHEN r.model_id IS NULL THEN 'model_profile' END, CASE WHEN r.output_id IS NULL THEN 'output_profile' END,
                            CASE WHEN s.scheme_id IS NULL THEN 'rate_scheme' END, t.lacking), '') AS unresolved
    FROM request r LEFT JOIN scheme s USING (cycle_id, row_num) LEFT JOIN treaties t USING (cycle_id, row_num)
)
SELECT cycle_id, row_num, unresolved IS NULL AS accepted, unresolved,
       CASE WHEN unresolved IS NULL THEN model_id END AS model_profile_id, CASE WHEN unresolved IS NULL THEN output_id END AS output_profile_id,
       CASE WHEN unresolved IS NULL THEN scheme_id END AS rate_scheme_id, CASE WHEN unresolved IS NULL THEN treaty_rows END AS treaty_rows
FROM judged
