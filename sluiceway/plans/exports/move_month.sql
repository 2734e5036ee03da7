CASE WHEN move_date <> '0000-00-00' AND regexp_full_match(move_date, '\d{4}-\d{2}-\d{2}')
     THEN move_date[1:4] || move_date[6:7] END
