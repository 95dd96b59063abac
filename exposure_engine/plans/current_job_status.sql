-- Latest status per job with its final-status time.
WITH ordered AS (
    SELECT *, lag(job_status) OVER (PARTITION BY job_id ORDER BY tracked_ts, id) AS old_status
    FROM job_status_log
),
transitions AS (
    SELECT job_id, id, old_status, job_status AS new_status, tracked_ts
    FROM ordered WHERE old_status IS NULL OR old_status <> job_status
),
cur AS (
    SELECT job_id,
           arg_max(job_status, (tracked_ts, id)) AS status,
           max(tracked_ts) AS last_ts,
           count(*) AS observations
    FROM job_status_log GROUP BY job_id
),
entered AS (
    SELECT job_id, arg_max(tracked_ts, (tracked_ts, id)) AS entered_ts FROM transitions GROUP BY job_id
),
current AS (
    SELECT c.job_id, c.status, c.last_ts,
           CASE WHEN c.status IN ('FINISHED', 'FAILED', 'CANCELLED') THEN e.entered_ts END AS completed_ts,
           c.observations
    FROM cur c LEFT JOIN entered e USING (job_id)
)
SELECT * FROM current
