-- The outcome of each row of "routed".
SELECT request_id, received_at, requested_fi_id, export_key, step, export_name, bucket, path,
       outcome AS status,
       CASE outcome WHEN 'skipped' THEN NULL
                    WHEN 'success' THEN 'successful export for FIID: ' || tenant
                                        || ' and Export Name: ' || export_name
                    WHEN 'empty' THEN 'ValueError (''No results to export! FIID: ' || tenant
                                      || ' Export Name: ' || export_name || ''',)'
                    ELSE message END AS message,
       if(outcome = 'success', row_count, NULL) AS row_count
FROM (
    SELECT *,
           coalesce(requested_fi_id, 'None') AS tenant,
           CASE WHEN bool_or(row_count IS NULL) OVER earlier_steps THEN 'skipped'
                WHEN status <> 'routed' THEN status
                WHEN row_count IS NULL THEN 'empty'
                ELSE 'success' END AS outcome
    FROM (
        SELECT * REPLACE (if(sees_until < available_at, NULL, row_count) AS row_count)
        FROM routed LEFT JOIN ({{export_row_counts}}) USING (bucket, path)
    )
    WINDOW earlier_steps AS (
        PARTITION BY request_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
