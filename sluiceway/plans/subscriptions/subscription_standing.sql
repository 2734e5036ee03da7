SELECT *,
       provider_name || ' ' || product_type AS level,
       has_subscriber AND is_active AS is_current,
       EXISTS (
           SELECT 1 FROM ({{counted_payments}}) AS paid
           WHERE paid.subscription_id = terms.subscription_id AND period_date = DATE '2024-02-29'
       ) AS is_paid
FROM ({{subscription_terms}}) AS terms JOIN providers USING (provider_id)
