WITH envelopes AS (
    SELECT DISTINCT *, if(json_type(try(payload::JSON)) = 'OBJECT', payload, NULL) AS event
    FROM export_requests
), classed AS (
    SELECT *,
           try((event ->> '$.Records[0].Sns.Message')::JSON) AS message,
           CASE WHEN event IS NULL THEN 'malformed'
                WHEN contains('aws.events', lower(event ->> 'source')) THEN 'scheduled'
                WHEN coalesce(event ->> 'Records', '') IN ('', '[]', '{}') THEN 'unknown'
                WHEN json_type(message) = 'OBJECT' THEN 'notification'
                ELSE 'malformed' END AS event_type,
           CASE event_type WHEN 'scheduled' THEN event WHEN 'notification' THEN message END AS body
    FROM envelopes
)
SELECT request_id, received_at, event_type,
       body ->> 'FIID' AS requested_fi_id,
       body ->> 'Table' AS export_key,
       if(body IS NULL, payload, NULL) AS payload
FROM classed
