-- Changes of each job's status ordered by observation time.
WITH ordered AS (
    SELECT *, lag(job_status) OVER (PARTITION BY job_id ORDER BY tracked_ts, id) AS old_status
    FROM job_status_log
),
transitions AS (
    SELECT job_id, id, old_status, job_status AS new_status, tracked_ts
    FROM ordered WHERE old_status IS NULL OR old_status <> job_status
)
SELECT * FROM transitions
