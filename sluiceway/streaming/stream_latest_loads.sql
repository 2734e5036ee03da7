SELECT fi_id, load_date, latest AS load_date_time,
       count(*) FILTER (loaded_at = latest) AS row_count,
       count(*) FILTER (loaded_at < latest) AS superseded_rows
FROM (
    SELECT fi_id, load_date_time AS loaded_at, load_date_time::DATE AS load_date,
           max(load_date_time) OVER (PARTITION BY fi_id, load_date_time::DATE) AS latest
    FROM mailing_list
    WHERE fi_id IS NOT NULL AND load_date_time IS NOT NULL
)
GROUP BY fi_id, load_date, latest
