SELECT * FROM campaign_customers
WHERE fi_id IS NOT NULL AND load_date_time::DATE = DATE '2024-02-15'
QUALIFY load_date_time = max(load_date_time) OVER (PARTITION BY fi_id)
