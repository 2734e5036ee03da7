SELECT period_date, coalesce(fi_id, 0) AS fi_id, provider_id,
       count(DISTINCT subscription_id) AS paid_subscriptions,
       max(payment_date) AS last_payment_date
FROM ({{counted_payments}})
JOIN subscriptions USING (subscription_id)
JOIN providers USING (provider_id)
GROUP BY ALL
