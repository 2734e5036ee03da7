SELECT fi_id, column_name,
       count(*) AS row_count,
       count(*) FILTER (value IS NULL) AS null_count,
       count(*) FILTER (rtrim(value, ' ') = '') AS blank_count,
       count(*) FILTER (regexp_matches(value, '[\x1f"\r\n]')) AS quoted_count,
       max(length(value)) FILTER (
           column_name NOT IN (
               'distance_to_branch', 'score', 'decile', 'expiration_date', 'data_load_date'
           )
       )::INTEGER AS max_length
FROM (SELECT fi_id, COLUMNS(* EXCLUDE (fi_id))::VARCHAR FROM prospects)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (fi_id))))
GROUP BY fi_id, column_name
