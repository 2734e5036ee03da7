SELECT subscription_id, issue, fi_id
FROM (
    SELECT subscription_id, fi_id,
           coalesce(rtrim(subscriber_id, ' '), '') = '' AS blank_subscriber,
           providers.provider_id IS NULL AS unknown_provider,
           fi_id IS NULL AS null_tenant,
           providers.provider_id IS NOT NULL AND (provider_name || product_type) IS NULL
               AS null_level,
           effective_date IS NULL AS null_effective_date,
           NOT regexp_full_match(coalesce(term, ''), '[0-9]{1,4}') AS irregular_term
    FROM subscriptions LEFT JOIN providers ON subscriptions.provider_id = providers.provider_id
) UNPIVOT (applies FOR issue IN (COLUMNS(* EXCLUDE (subscription_id, fi_id))))
WHERE applies
