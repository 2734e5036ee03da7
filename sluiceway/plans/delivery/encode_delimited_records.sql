SELECT fi_id,
       array_to_string(
           [if(regexp_matches(field, '[\x1f"\r\n]'), '"' || replace(field, '"', '""') || '"',
               coalesce(field, ''))
            FOR field IN fields],
           chr(31)
       ) AS record,
       strlen(record) + 2 AS byte_count
FROM (
    SELECT fi_id::BIGINT AS fi_id, [*COLUMNS(*)] AS fields
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (
            SELECT * REPLACE (strftime(data_load_date, '%Y-%m-%d %H:%M:%S') AS data_load_date)
            FROM prospects
        )
    )
)
