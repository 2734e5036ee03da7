WITH per_load AS (
    SELECT fi_id, customer_key, load_date_time, address_1, city, state, zipcode
    FROM campaign_customers
    WHERE fi_id IS NOT NULL AND load_date_time IS NOT NULL AND rtrim(customer_key, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY fi_id, customer_key, load_date_time
        ORDER BY address_1 DESC, city DESC, state DESC, zipcode DESC
    ) = 1
), numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY fi_id, customer_key ORDER BY load_date_time)
           - row_number() OVER (
               PARTITION BY fi_id, customer_key, address_1, city, state, zipcode
               ORDER BY load_date_time
           ) AS run
    FROM per_load
)
SELECT fi_id, customer_key,
       min(load_date_time) AS valid_from,
       lead(min(load_date_time)) OVER (
           PARTITION BY fi_id, customer_key ORDER BY min(load_date_time)
       ) AS valid_to,
       address_1, city, state, zipcode,
       count(*) AS load_count
FROM numbered
GROUP BY fi_id, customer_key, address_1, city, state, zipcode, run
