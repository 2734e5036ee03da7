SELECT request_id, received_at, status,
       json_object('Error', message, 'FIID', requested_fi_id, 'ExportFileKey', export_key,
                   'Alarm', 'FAILURE', 'Type', 'spark', 'Name', 'sluiceway', 'Product', 'exports')
           ::VARCHAR AS alert
FROM ({{export_outcomes}})
WHERE status NOT IN ('success', 'skipped')
