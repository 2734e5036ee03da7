SELECT subscription_id, fi_id, term_months, end_date,
       if(is_active, 'ACTIVE', 'INACTIVE') AS current_status
FROM ({{subscription_terms}})
