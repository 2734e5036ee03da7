SELECT COLUMNS(lambda name: name NOT LIKE 'cm\_%' ESCAPE '\'
                            AND name NOT IN ('vendor_person_id', 'load_date_time')),
       'livetech' AS vendor,
       COLUMNS('^cm_'),
       vendor_person_id,
       load_date_time,
       TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM ({{todays_campaign_customers}})
