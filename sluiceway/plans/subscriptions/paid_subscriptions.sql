SELECT subscription_id, coalesce(fi_id, 0) AS fi_id, provider_id,
       provider_name || ' ' || product_type AS subscription_level,
       referral_rate,
       count(DISTINCT payment_id) AS payment_count,
       min(payment_date) AS first_payment_date,
       max(payment_date) AS last_payment_date
FROM ({{counted_payments}})
JOIN subscriptions USING (subscription_id)
JOIN providers USING (provider_id)
WHERE period_date = DATE '2024-02-29'
GROUP BY ALL
