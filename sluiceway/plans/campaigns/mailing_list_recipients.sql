SELECT fi_id, list_name, customer_key, coalesce(found, false) AS matched,
       full_name, email, address_1, city, state, zipcode
FROM (SELECT DISTINCT fi_id, list_name, customer_key FROM ({{export_mailing_list}}))
LEFT JOIN (
    SELECT *, true AS found FROM ({{todays_campaign_customers}})
    QUALIFY row_number() OVER (
        PARTITION BY fi_id, customer_key
        ORDER BY full_name DESC, email DESC, address_1 DESC, city DESC, state DESC, zipcode DESC
    ) = 1
) USING (fi_id, customer_key)
WHERE rtrim(customer_key, ' ') <> ''
