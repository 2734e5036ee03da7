SELECT * EXCLUDE (data_load_date),
       'FICO' AS vendor_name,
       strftime(data_load_date, '%Y-%m-%d') AS load_date,
       TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM prospect_customer_mapping
