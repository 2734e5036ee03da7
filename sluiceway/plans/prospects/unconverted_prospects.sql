SELECT fi_id, prospect_key, branch_id, email, score, expiration_date
FROM (
    SELECT * FROM prospects
    WHERE rtrim(prospect_key, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY fi_id, prospect_key
        ORDER BY data_load_date DESC, expiration_date DESC, drop_flag DESC, score DESC,
                 branch_id DESC, email DESC
    ) = 1
)
ANTI JOIN (SELECT * FROM prospect_customer_mapping WHERE rtrim(customer_key, ' ') <> '')
    USING (fi_id, prospect_key)
WHERE (expiration_date IS NULL OR expiration_date >= DATE '2024-02-15')
  AND drop_flag IS DISTINCT FROM 'Y'
