SELECT fi_id,
       lower(rtrim(subscriber_id, ' ')) AS subscriber_key,
       min(effective_date) AS first_acquired_date,
       max(effective_date) AS last_acquired_date,
       count(*) AS subscription_count,
       count(*) FILTER (is_active) AS active_count,
       if(bool_or(is_active), 'ACTIVE', 'INACTIVE') AS current_status
FROM ({{subscription_terms}})
WHERE has_subscriber
GROUP BY fi_id, subscriber_key
