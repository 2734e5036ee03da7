SELECT customer_key, replace(list_name, '[Entity]', '') AS list_name, fi_id, load_date_time
FROM ({{todays_mailing_list}})
