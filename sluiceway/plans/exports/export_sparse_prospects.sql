-- The empty first branch supplies the positions and types of the main vendor's layout.
SELECT * RENAME (individual_age_ccyymm AS age)
FROM (SELECT * REPLACE (NULL::INTEGER AS individual_age_ccyymm) FROM ({{export_prospects}}))
WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (data_load_date, encoded)
         REPLACE (coalesce(prospect_key, fi_id || vendor_person_id) AS prospect_key,
                  coalesce(master_person_id, encoded[:76] || '_' || encoded[77:])
                      AS master_person_id),
       'Acxiom' AS vendor_name,
       strftime(data_load_date, '%Y-%m-%d') AS load_date,
       TIMESTAMP '2024-02-15 18:00:00' AS file_creation_date_time
FROM (SELECT *, to_base64(encode(sha256(vendor_person_id))) AS encoded FROM sparse_prospects)
