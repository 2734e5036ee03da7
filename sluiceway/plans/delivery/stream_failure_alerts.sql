SELECT request_id, received_at, requested_fi_id AS tenant, export_key AS request_key,
       CASE WHEN status = 'empty' THEN 'no_rows'
            WHEN status = 'unknown_key' THEN 'unknown_key'
            WHEN step IS NULL THEN 'bad_event'
            ELSE 'invalid_tenant' END AS reason,
       if(status = 'empty', step, NULL) AS failed_step,
       'FAILURE' AS alarm
FROM ({{export_outcomes}})
WHERE status NOT IN ('success', 'skipped')
