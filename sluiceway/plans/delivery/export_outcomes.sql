WITH routed AS (SELECT *, received_at AS sees_until FROM ({{route_export_requests}}))
{{served_requests}}
