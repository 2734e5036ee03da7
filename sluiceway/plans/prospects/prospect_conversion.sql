WITH latest AS (
    SELECT fi_id, prospect_key, decile FROM prospects
    WHERE rtrim(prospect_key, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY fi_id, prospect_key ORDER BY data_load_date DESC, decile DESC
    ) = 1
), links AS (
    SELECT fi_id, prospect_key, true AS is_linked, is_confirmed
    FROM prospect_customer_mapping
    LEFT JOIN (SELECT DISTINCT fi_id, customer_key, true AS is_confirmed FROM vendor_customers)
        USING (fi_id, customer_key)
    WHERE rtrim(customer_key, ' ') <> ''
)
SELECT fi_id, decile,
       count(DISTINCT prospect_key) AS prospect_count,
       count(DISTINCT prospect_key) FILTER (is_linked) AS linked_count,
       count(DISTINCT prospect_key) FILTER (is_confirmed) AS confirmed_count,
       linked_count / prospect_count AS conversion_rate
FROM latest LEFT JOIN links USING (fi_id, prospect_key)
GROUP BY fi_id, decile
