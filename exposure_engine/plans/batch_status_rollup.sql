-- Batch status by precedence over its jobs' current statuses.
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
),
tagged AS (
    SELECT job_id, tracked_ts, id, TRY_CAST(json_extract(tracking_data, '$.batchId') AS BIGINT) AS batch_id,
           json_type(tracking_data, '$.batchId') AS t
    FROM job_status_log
    WHERE json_valid(tracking_data)
),
jb AS (
    SELECT job_id, arg_max(batch_id, (tracked_ts, id)) AS batch_id
    FROM tagged WHERE t IN ('UBIGINT', 'BIGINT') GROUP BY job_id
)
SELECT jb.batch_id,
       CASE WHEN bool_or(status IN ('RUNNING', 'QUEUED', 'PENDING', 'SUBMITTED', 'CANCEL_REQUESTED', 'CANCELLING'))
                 THEN 'ACTIVE'
            WHEN bool_and(status = 'CANCELLED') THEN 'CANCELLED'
            WHEN bool_or(status = 'ERROR') THEN 'ERROR'
            WHEN bool_or(status = 'FAILED') THEN 'FAILED'
            WHEN bool_and(status = 'FINISHED') THEN 'COMPLETED'
            ELSE 'ACTIVE' END AS status,
       count(*) AS jobs,
       count(*) FILTER (WHERE status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
FROM current c JOIN jb USING (job_id)
GROUP BY jb.batch_id
