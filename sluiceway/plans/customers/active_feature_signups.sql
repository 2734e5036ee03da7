SELECT fi_id,
       lower(rtrim(feature_name, ' ')) AS feature,
       count(*) AS enrolment_count,
       min(active_start_date) AS active_since,
       if(count(active_end_date) = count(*), max(active_end_date), NULL) AS active_until
FROM feature_signup
WHERE fi_id IS NOT NULL AND rtrim(feature_name, ' ') <> '' AND deleted_date IS NULL
  AND DATE '2024-02-15' BETWEEN active_start_date AND coalesce(active_end_date, DATE '2024-02-15')
GROUP BY fi_id, feature
