SELECT payment_id, subscription_id, payment_date, issue, count(*) AS copies
FROM (
    SELECT *,
           coalesce(rtrim(payment_id, ' '), '') = '' AS blank_payment_id,
           NOT EXISTS (
               SELECT 1 FROM subscriptions WHERE subscription_id = payments.subscription_id
           ) AS unknown_subscription,
           payment_date IS NULL AS null_payment_date,
           NOT blank_payment_id AND count(*) OVER (PARTITION BY payment_id) > 1
               AS repeated_payment_id
    FROM payments
) UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (payment_id, subscription_id, payment_date))))
WHERE applies
GROUP BY ALL
