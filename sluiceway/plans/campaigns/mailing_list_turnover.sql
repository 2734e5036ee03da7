WITH snapshot_rows AS (
    SELECT *, load_date_time::DATE AS snapshot_date,
           dense_rank() OVER (PARTITION BY fi_id ORDER BY load_date_time::DATE) AS number
    FROM mailing_list
    WHERE fi_id IS NOT NULL AND load_date_time IS NOT NULL
    QUALIFY load_date_time = max(load_date_time) OVER (PARTITION BY fi_id, load_date_time::DATE)
), members AS (
    SELECT DISTINCT fi_id, number, list_id, customer_key FROM snapshot_rows
    WHERE list_id IS NOT NULL AND rtrim(customer_key, ' ') <> ''
)
SELECT fi_id, snapshot_date, list_id,
       count(is_member) AS member_count,
       count(*) FILTER (was_member IS NULL) AS added_count,
       count(*) FILTER (is_member IS NULL) AS removed_count
FROM (SELECT *, true AS is_member FROM members)
FULL JOIN (SELECT * REPLACE (number + 1 AS number), true AS was_member FROM members)
    USING (fi_id, number, list_id, customer_key)
JOIN (SELECT DISTINCT fi_id, number, snapshot_date FROM snapshot_rows) USING (fi_id, number)
GROUP BY fi_id, snapshot_date, list_id
