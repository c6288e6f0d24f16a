-- One row per refresh run, from its status and job events.  DuckDB dialect.
WITH told AS (
  SELECT DISTINCT account, detail.execution_id AS execution_id, event_time, source = 'aws.glue' AS is_job,
    detail.status AS status, detail.state AS state, detail.name AS name, detail.error AS error
  FROM run_events
  WHERE detail.execution_id IS NOT NULL
    AND ((source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change')
      OR (source = 'aws.glue' AND detail_type = 'Glue Job State Change'))
),
ended AS (
  SELECT account, execution_id, status FROM told WHERE NOT is_job AND status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account, execution_id ORDER BY event_time DESC, status DESC) = 1
),
failed AS (
  SELECT account, execution_id, name AS failed_job, error FROM told
  WHERE is_job AND state IN ('FAILED', 'TIMEOUT', 'STOPPED')
  QUALIFY row_number() OVER (PARTITION BY account, execution_id
    ORDER BY event_time, name NULLS LAST, error NULLS LAST) = 1
),
runs AS (
  SELECT account, execution_id, min(event_time) AS started_at, max(event_time) AS last_event_at,
    count(DISTINCT name) FILTER (is_job AND state = 'SUCCEEDED') AS jobs_succeeded
  FROM told GROUP BY ALL
)
SELECT account, execution_id, started_at, last_event_at, status, jobs_succeeded, failed_job, error
FROM runs LEFT JOIN ended USING (account, execution_id) LEFT JOIN failed USING (account, execution_id)
