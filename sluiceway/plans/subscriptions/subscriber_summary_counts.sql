SELECT DATE '2024-02-29' AS period_date,
       fi_id,
       min(s.provider_reference) AS provider_reference,
       min(s.provider_name) AS provider_name,
       min(level) AS subscription_level,
       referral_rate,
       count(*) AS quantity
FROM ({{subscription_standing}}) AS s
WHERE is_current OR is_paid
GROUP BY fi_id, referral_rate, lower(rtrim(s.provider_reference, ' ')),
         lower(rtrim(s.provider_name, ' ')), lower(rtrim(level, ' '))
