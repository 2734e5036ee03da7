SELECT fi_id, customer_key, master_person_id, full_name, address_1, city, state, zipcode, email,
       data_load_date, min(data_load_date) OVER customer AS first_load_date
FROM vendor_customers
WHERE rtrim(customer_key, ' ') <> ''
WINDOW customer AS (PARTITION BY fi_id, customer_key)
QUALIFY row_number() OVER (
    customer ORDER BY data_load_date DESC, master_person_id DESC, full_name DESC, address_1 DESC,
                      city DESC, state DESC, zipcode DESC, email DESC
) = 1
