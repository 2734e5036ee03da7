SELECT fi_id, provider_id,
       count(*) FILTER (is_current AND is_paid) AS current_and_paid,
       count(*) FILTER (is_current AND NOT is_paid) AS current_only,
       count(*) FILTER (NOT is_current AND is_paid) AS paid_only,
       count(*) FILTER (NOT is_current AND NOT is_paid) AS neither
FROM ({{subscription_standing}})
GROUP BY fi_id, provider_id
