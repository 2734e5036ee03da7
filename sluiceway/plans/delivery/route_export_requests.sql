WITH judged AS (
    SELECT *,
           contains(prefix_template, '{fi_id}') AS per_tenant,
           if(per_tenant AND regexp_full_match(requested_fi_id, '[0-9]{1,18}'),
              requested_fi_id, NULL)::BIGINT AS fi_id,
           CASE WHEN event_type IN ('unknown', 'malformed')
                    THEN ['error', event_type || ' event: ' || coalesce(payload, 'None')]
                WHEN step IS NULL
                    THEN ['unknown_key',
                          'export_file_key ' || coalesce(export_key, 'None') || ' not found!']
                WHEN per_tenant AND fi_id IS NULL
                    THEN ['error', 'invalid FIID: ' || coalesce(requested_fi_id, 'None')]
                ELSE ['routed', NULL] END AS verdict
    FROM ({{decode_export_requests}}) LEFT JOIN export_catalog USING (export_key)
), filled AS (
    SELECT *,
           [template.replace('{fi_id}', coalesce(fi_id::VARCHAR, ''))
                    .replace('{export_name}', export_name)
                    .replace('{vendor}', vendor)
                    .replace('{env}', 'prod')
                    .replace('{region}', 'west')
                    .replace('{date}', received_at::DATE::VARCHAR)
                    .replace('{current_month_last_date}', last_day(received_at)::VARCHAR)
            FOR template IN [source_database, bucket_template, prefix_template]
            IF verdict[1] = 'routed'] AS places
    FROM judged
)
SELECT request_id, received_at, requested_fi_id, export_key, step, export_name, query_name, fi_id,
       received_at AS run_at, source_cluster, places[1] AS source_database, places[2] AS bucket,
       places[3] || '/' || export_name || '.txt' AS path,
       verdict[1] AS status, verdict[2] AS message
FROM filled
