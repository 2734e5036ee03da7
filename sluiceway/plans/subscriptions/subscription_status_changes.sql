SELECT subscription_id, fi_id, provider_id, subscriber_id AS subscriber_reference, end_date,
       if(last_day(effective_date) = DATE '2024-01-31' OR DATE '2024-01-15' < end_date,
          'ACTIVE', 'INACTIVE') AS previous_status,
       if(is_active, 'ACTIVE', 'INACTIVE') AS current_status
FROM ({{subscription_terms}})
WHERE has_subscriber AND previous_status <> current_status
