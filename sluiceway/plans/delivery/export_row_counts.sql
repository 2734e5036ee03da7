-- How many rows each file that is due in "routed" would get, and when the first was loaded.
WITH due AS (
    SELECT query_name, bucket, path, fi_id, max(run_at)::DATE AS run_date,
           max(sees_until) AS sees_until
    FROM routed WHERE status = 'routed' GROUP BY ALL
), extracted AS (
    SELECT 'export_prospects' AS query_name, fi_id, data_load_date FROM prospects
    UNION ALL SELECT 'export_sparse_prospects', fi_id, data_load_date FROM sparse_prospects
    UNION ALL SELECT 'export_vendor_customers', fi_id, data_load_date FROM vendor_customers
    UNION ALL SELECT 'export_prospect_customer_mapping', fi_id, data_load_date
              FROM prospect_customer_mapping
    UNION ALL SELECT 'export_feature_signup', NULL, NULL FROM feature_signup
), reported AS (
    SELECT due.* EXCLUDE (fi_id), terms.fi_id, has_subscriber, referral_rate,
           lower(rtrim(provider_reference, ' ')) AS provider_code,
           lower(rtrim(provider_name, ' ')) AS provider,
           lower(rtrim(provider_name || ' ' || product_type, ' ')) AS level,
           has_subscriber AND (last_day(effective_date) = last_day(run_date) OR run_date < end_date)
           OR EXISTS (
               SELECT 1 FROM ({{counted_payments}}) AS paid
               WHERE paid.subscription_id = terms.subscription_id
                 AND period_date = last_day(run_date)
           ) AS qualifies
    FROM ({{subscription_terms}}) AS terms
    JOIN providers USING (provider_id)
    JOIN due ON due.fi_id IS NULL AND query_name <> 'export_feature_signup'
)
SELECT bucket, path, count(*) AS row_count,
       min(coalesce(data_load_date, '-infinity')) AS available_at
FROM due JOIN extracted
    ON due.query_name = extracted.query_name AND due.fi_id IS NOT DISTINCT FROM extracted.fi_id
WHERE data_load_date IS NULL OR data_load_date <= sees_until
GROUP BY ALL
UNION ALL
SELECT bucket, path, arg_max(row_count, load_date_time), min(load_date_time)
FROM due JOIN ({{load_history}}) AS loads USING (fi_id)
WHERE query_name = 'export_' || source_table AND load_date_time::DATE = run_date
  AND load_date_time <= sees_until
GROUP BY ALL
UNION ALL
SELECT bucket, path, count(DISTINCT (fi_id, provider_code, provider, level, referral_rate)), NULL
FROM reported WHERE query_name = 'export_subscriber_summary' AND qualifies GROUP BY ALL
UNION ALL
SELECT bucket, path, count(DISTINCT (fi_id, level)), NULL
FROM reported WHERE query_name = 'export_referral_fee_summary' AND qualifies GROUP BY ALL
UNION ALL
SELECT bucket, path, count(*), NULL
FROM reported
WHERE query_name = 'export_subscriber_detail_status' AND has_subscriber AND provider = 'experian'
GROUP BY ALL
