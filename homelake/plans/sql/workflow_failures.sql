-- Workflow failure events, one per event id, the copy received first.  DuckDB dialect.
SELECT event_id, arg_min(event_time, received_at) AS event_time, min(received_at) AS received_at,
  arg_min(detail.status, received_at) AS status, arg_min(detail.name, received_at) AS name,
  arg_min(detail.execution_id, received_at) AS execution_id, arg_min(detail.error, received_at) AS error
FROM run_events
WHERE source = 'aws.states' AND detail_type = 'Step Functions Execution Status Change'
  AND detail.status IN ('FAILED', 'TIMED_OUT', 'ABORTED')
GROUP BY event_id
