SELECT *, last_day(payment_date) AS period_date
FROM payments
WHERE rtrim(payment_id, ' ') <> '' AND payment_date IS NOT NULL
