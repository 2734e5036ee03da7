WITH terms AS (
    SELECT * FROM ({{subscription_terms}}) SEMI JOIN providers USING (provider_id)
), periods AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(effective_date))::TIMESTAMP,
        TIMESTAMP '2024-02-01',
        INTERVAL 1 MONTH
    ))) AS period_date
    FROM terms
), counted AS (
    SELECT period_date, fi_id, provider_id, subscription_id
    FROM terms JOIN periods ON effective_date <= period_date
    WHERE has_subscriber AND (last_day(effective_date) = period_date OR end_date > period_date)
    UNION
    SELECT period_date, fi_id, provider_id, subscription_id
    FROM terms JOIN ({{counted_payments}}) USING (subscription_id)
    WHERE period_date <= DATE '2024-02-29'
)
SELECT period_date, fi_id, provider_id, count(*) AS quantity FROM counted GROUP BY ALL
