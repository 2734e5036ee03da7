SELECT * EXCLUDE (age, distance_to_branch, time_zone, score, wireless_flag, decile, phone_number,
                  expiration_date, vendor_name, vendor_person_id, load_date,
                  file_creation_date_time),
       age, distance_to_branch, time_zone, score, wireless_flag, decile, phone_number,
       expiration_date, vendor_name, vendor_person_id, load_date
FROM (({{export_prospects}}) UNION ALL BY NAME ({{export_sparse_prospects}}))
