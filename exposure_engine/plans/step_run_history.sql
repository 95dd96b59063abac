WITH output AS (
    SELECT *, CASE WHEN json_valid(output_data) THEN output_data::json END AS doc FROM ledger_entries WHERE kind = 'run'
)
SELECT r.entry_id AS run_id, c.name AS cycle_name, s.stage_num, s.stage_name, s.num AS step_num, s.name AS step_name, r.num AS run_num, r.status,
       r.created_ts AS started_ts, epoch_us(r.completed_ts - r.created_ts) / 1e6 AS duration_s, r.doc ->> '$.step_id' AS out_step_id, r.doc ->> '$.run' AS out_run
FROM output r
JOIN ledger_entries s ON s.entry_id = r.parent_id AND s.kind = 'step'
JOIN ledger_entries c ON c.entry_id = s.parent_id AND c.kind = 'cycle'
