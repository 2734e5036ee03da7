SELECT DATE '2024-02-29' AS period_date,
       fi_id,
       count(*) AS quantity,
       count(*) FILTER (referral_rate IS NULL) AS unrated_quantity,
       coalesce(sum(referral_rate), 0)::DECIMAL(28, 4) AS fee_total
FROM ({{subscription_standing}})
WHERE is_current OR is_paid
GROUP BY fi_id
