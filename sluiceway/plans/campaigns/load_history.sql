SELECT *,
       load_date_time = max(load_date_time) OVER (
           PARTITION BY source_table, fi_id, load_date_time::DATE
       ) AS is_day_latest,
       lag(load_date_time) OVER in_order AS previous_load_date_time,
       lag(row_count) OVER in_order AS previous_row_count,
       row_count / previous_row_count AS size_ratio
FROM ({{snapshot_loads}})
WINDOW in_order AS (PARTITION BY source_table, fi_id ORDER BY load_date_time)
