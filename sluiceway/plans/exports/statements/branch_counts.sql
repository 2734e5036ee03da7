-- A tenant's prospects per branch in its newest delivery as of the run, with all run parameters.
SELECT branch_id,
       prospect_rows,
       :fi_id AS fi_id,
       :export_name AS delivery_name,
       :query_name AS query_name,
       :export_file_key AS request_key,
       :vendor AS vendor,
       :date AS run_date,
       :env AS env,
       :region AS region,
       :creation_date_time AS creation_date_time,
       :current_month_last_date AS current_month_last_date
FROM (
    SELECT nullif(branch_id, '') AS branch_id, count(*) AS prospect_rows
    FROM {prospects}
    JOIN (
        SELECT max(data_load_date) AS newest
        FROM {prospects}
        WHERE fi_id = :fi_id AND data_load_date <= CAST(:creation_date_time AS TIMESTAMP_NTZ)
    ) ON data_load_date = newest
    WHERE fi_id = :fi_id
    GROUP BY nullif(branch_id, '')
)
