WITH main AS (
    SELECT DISTINCT fi_id, lower(trim(email, ' ')) AS address, true AS in_main
    FROM prospects WHERE contains(email, '@')
), sparse AS (
    SELECT DISTINCT fi_id, lower(trim(email, ' ')) AS address, true AS in_sparse
    FROM sparse_prospects WHERE contains(email, '@')
)
SELECT fi_id,
       count(*) FILTER (in_main AND in_sparse IS NULL) AS main_only,
       count(*) FILTER (in_sparse AND in_main IS NULL) AS sparse_only,
       count(*) FILTER (in_main AND in_sparse) AS in_both,
       in_both / nullif(count(address), 0) AS overlap_share
FROM (SELECT fi_id FROM prospects UNION SELECT fi_id FROM sparse_prospects)
LEFT JOIN (SELECT * FROM main FULL JOIN sparse USING (fi_id, address)) USING (fi_id)
GROUP BY fi_id
