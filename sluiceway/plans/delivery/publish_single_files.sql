-- Besides its fields, a record has three separators and a CRLF.
SELECT fi_id,
       'reservoir/mailing_list/' || fi_id || '/vendor_livetech/2024-02-15/mailing_list.txt' AS path,
       count(*) AS row_count,
       sum(5 + list_sum([
           strlen(if(regexp_matches(field, '[\x1f"\r\n]'), '"' || replace(field, '"', '""') || '"',
                     coalesce(field, '')))
           FOR field IN [customer_key, list_name, fi_id::VARCHAR,
                         strftime(load_date_time, '%Y-%m-%d %H:%M:%S')]
       ]))::BIGINT AS byte_count
FROM ({{export_mailing_list}})
GROUP BY fi_id
