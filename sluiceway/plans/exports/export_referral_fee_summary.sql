SELECT * REPLACE (1::BIGINT AS quantity), TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM ({{referral_summary_counts}})
