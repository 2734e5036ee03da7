WITH parsed AS (
    SELECT * REPLACE (coalesce(fi_id, 0) AS fi_id),
           coalesce(rtrim(subscriber_id, ' ') <> '', false) AS has_subscriber,
           coalesce(regexp_extract(term, '^[\s\v]*([+-]?[0-9]+)', 1), '') AS digits,
           if(digits = '', 0, try_cast(digits AS BIGINT)) AS term_months
    FROM subscriptions
), shifted AS (
    SELECT *,
           effective_date
               + to_months(if(term_months BETWEEN -200000 AND 200000, term_months, NULL)::INTEGER)
               AS any_end
    FROM parsed
)
SELECT * EXCLUDE (digits, any_end),
       if(year(any_end) BETWEEN 1 AND 9999, any_end::DATE, NULL) AS end_date,
       coalesce(last_day(effective_date) = DATE '2024-02-29' OR DATE '2024-02-15' < end_date, false)
           AS is_active
FROM shifted
