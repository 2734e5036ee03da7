SELECT fi_id, campaign,
       count(DISTINCT customer) AS customer_count,
       count(DISTINCT customer) FILTER (setting IN ('1', 'Y')) AS audience_count,
       count(DISTINCT customer) FILTER (setting IN ('1', 'Y') AND contains(email, '@'))
           AS email_count
FROM (
    SELECT *, if(rtrim(customer_key, ' ') <> '', customer_key, NULL) AS customer
    FROM ({{todays_campaign_customers}})
) UNPIVOT INCLUDE NULLS (setting FOR campaign IN (COLUMNS('^cm_')))
GROUP BY fi_id, campaign
