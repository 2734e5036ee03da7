SELECT source_table, fi_id, load_date_time::DATE AS load_date, load_date_time, row_count,
       last_request_at
FROM (
    SELECT *, (
        SELECT max(received_at) FROM ({{route_export_requests}}) AS asked
        WHERE asked.fi_id = loads.fi_id AND query_name = 'export_' || source_table
          AND received_at::DATE = load_date_time::DATE
    ) AS last_request_at
    FROM ({{load_history}}) AS loads
)
WHERE is_day_latest AND NOT coalesce(last_request_at >= load_date_time, false)
