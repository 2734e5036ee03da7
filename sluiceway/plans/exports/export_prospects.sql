SELECT * EXCLUDE (vendor_person_id, data_load_date, vendor_file_name)
         REPLACE ({{move_month}} AS move_date),
       'FICO' AS vendor_name,
       vendor_person_id,
       strftime(data_load_date, '%Y-%m-%d') AS load_date,
       TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM prospects
