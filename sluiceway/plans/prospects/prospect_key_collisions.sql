SELECT fi_id, prospect_key,
       count(*) FILTER (NOT is_sparse) AS main_rows,
       count(*) FILTER (is_sparse) AS sparse_rows,
       count(*) FILTER (was_filled) AS filled_rows,
       count(DISTINCT vendor_person_id) FILTER (rtrim(vendor_person_id, ' ') <> '') AS vendor_ids
FROM (
    SELECT fi_id, prospect_key, vendor_person_id, false AS is_sparse, false AS was_filled
    FROM prospects
    UNION ALL
    SELECT fi_id, coalesce(prospect_key, fi_id || vendor_person_id), vendor_person_id, true,
           prospect_key IS NULL
    FROM sparse_prospects
)
WHERE rtrim(prospect_key, ' ') <> ''
GROUP BY fi_id, prospect_key
HAVING count(*) > 1
