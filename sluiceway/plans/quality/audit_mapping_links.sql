WITH links AS (
    SELECT fi_id, prospect_key, customer_key, count(*) AS copies,
           if(rtrim(prospect_key, ' ') <> '', prospect_key, NULL) AS prospect,
           if(rtrim(customer_key, ' ') <> '', customer_key, NULL) AS customer
    FROM prospect_customer_mapping
    GROUP BY fi_id, prospect_key, customer_key
)
SELECT fi_id, prospect_key, customer_key, copies,
       EXISTS (SELECT 1 FROM prospects p WHERE p.fi_id = l.fi_id AND p.prospect_key = l.prospect)
           AS prospect_found,
       EXISTS (
           SELECT 1 FROM vendor_customers c WHERE c.fi_id = l.fi_id AND c.customer_key = l.customer
       ) AS customer_found,
       (SELECT count(o.customer) FROM links o WHERE o.fi_id = l.fi_id AND o.prospect = l.prospect)
           AS customers_of_prospect,
       (SELECT count(o.prospect) FROM links o WHERE o.fi_id = l.fi_id AND o.customer = l.customer)
           AS prospects_of_customer
FROM links l
