-- Photo rows per date_taken shape.
SELECT CASE WHEN date_taken IS NULL THEN 'null' WHEN date_taken = '' THEN 'empty'
  WHEN starts_with(date_taken, '0000-00-00') THEN 'zero'
  WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND substr(date_taken, 11, 1) = ' ' AND try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'datetime'
  WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND substr(date_taken, 11, 1) = 'T' AND try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'datetime_t'
  WHEN regexp_full_match(date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(substr(date_taken, 1, 10), '%Y-%m-%d') IS NOT NULL THEN 'date'
  ELSE 'other' END AS date_class, count(*) AS photo_count FROM photos GROUP BY 1
