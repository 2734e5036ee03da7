SELECT DATE '2024-02-29' AS period_date,
       fi_id,
       subscriber_id AS subscriber_reference,
       effective_date AS first_acquired_date,
       if(is_active, 'ACTIVE', 'INACTIVE') AS current_status,
       provider_name || ' ' || product_type AS subscription_level,
       TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM ({{subscription_terms}}) JOIN providers USING (provider_id)
WHERE has_subscriber AND lower(rtrim(provider_name, ' ')) = 'experian'
