-- The same as serving one scheduled event per key, and per tenant where the key has tenants,
-- except that the run sees all rows, whenever they were loaded.
WITH tenants AS (
    SELECT fi_id FROM prospects UNION SELECT fi_id FROM sparse_prospects
    UNION SELECT fi_id FROM vendor_customers UNION SELECT fi_id FROM prospect_customer_mapping
    UNION SELECT fi_id FROM mailing_list UNION SELECT fi_id FROM campaign_customers
    UNION SELECT NULL
), export_requests AS MATERIALIZED (
    SELECT row_number() OVER () AS request_id,
           TIMESTAMP '2024-02-15 18:00:00' AS received_at,
           json_object('source', 'aws.events', 'FIID', fi_id, 'Table', export_key)::VARCHAR
               AS payload
    FROM (
        SELECT export_key, bool_or(contains(prefix_template, '{fi_id}')) AS per_tenant
        FROM export_catalog GROUP BY export_key
    ) JOIN tenants ON per_tenant = (fi_id IS NOT NULL)
), routed AS (
    SELECT *, TIMESTAMP 'infinity' AS sees_until FROM ({{route_export_requests}})
)
SELECT * EXCLUDE (request_id, received_at) FROM ({{served_requests}})
