SELECT fi_id, vendor_name, branch_id,
       count(*) FILTER (expiration_date < DATE '2024-02-15') AS expired_rows,
       count(*) FILTER (expiration_date BETWEEN DATE '2024-02-15' AND DATE '2024-02-29')
           AS expiring_rows,
       count(*) AS all_rows,
       TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM ({{unified_prospects}})
GROUP BY fi_id, vendor_name, branch_id
