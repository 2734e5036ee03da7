SELECT fi_id, customer_key, full_name, email, phone_number, address_1, zipcode, load_date_time,
       min(load_date_time) OVER customer AS first_seen
FROM campaign_customers
WHERE fi_id IS NOT NULL AND load_date_time IS NOT NULL AND rtrim(customer_key, ' ') <> ''
WINDOW customer AS (PARTITION BY fi_id, customer_key)
QUALIFY row_number() OVER (
    customer ORDER BY load_date_time DESC, full_name DESC, email DESC, phone_number DESC,
                      address_1 DESC, zipcode DESC
) = 1
