SELECT DATE '2024-02-29' AS period_date, fi_id, min(level) AS subscription_level,
       count(*) AS quantity
FROM ({{subscription_standing}})
WHERE is_current OR is_paid
GROUP BY fi_id, lower(rtrim(level, ' '))
