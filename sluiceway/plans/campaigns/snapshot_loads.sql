SELECT source_table, fi_id, load_date_time, count(*) AS row_count
FROM (
    SELECT 'mailing_list' AS source_table, fi_id, load_date_time FROM mailing_list
    UNION ALL
    SELECT 'campaign_customers', fi_id, load_date_time FROM campaign_customers
)
WHERE fi_id IS NOT NULL AND load_date_time IS NOT NULL
GROUP BY ALL
