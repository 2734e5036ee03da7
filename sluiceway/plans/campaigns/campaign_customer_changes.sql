WITH new_rows AS ({{todays_campaign_customers}}),
old_rows AS (
    SELECT * FROM campaign_customers
    WHERE fi_id IN (SELECT fi_id FROM new_rows) AND load_date_time < TIMESTAMP '2024-02-15'
    QUALIFY load_date_time = max(load_date_time) OVER (PARTITION BY fi_id)
), cells AS (
    SELECT * FROM (
        SELECT * EXCLUDE (load_date_time), true AS is_new FROM new_rows
        UNION ALL
        SELECT * EXCLUDE (load_date_time), false FROM old_rows
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (fi_id, customer_key, is_new))))
    WHERE rtrim(customer_key, ' ') <> ''
), value_sets AS (
    SELECT fi_id, customer_key, name,
           list_sort(list(DISTINCT coalesce('=' || value, 'null')) FILTER (is_new)) AS new_values,
           list_sort(list(DISTINCT coalesce('=' || value, 'null')) FILTER (NOT is_new))
               AS old_values
    FROM cells GROUP BY ALL
)
SELECT fi_id, customer_key,
       CASE WHEN count(old_values) = 0 THEN 'added'
            WHEN count(new_values) = 0 THEN 'removed'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', string_agg(name, ',' ORDER BY name), NULL) AS changed_columns
FROM value_sets
WHERE old_values IS DISTINCT FROM new_values
GROUP BY fi_id, customer_key
