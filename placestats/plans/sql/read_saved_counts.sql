-- Integer saved counts of the photo_counts stage.
SELECT * FROM (SELECT file_name, line_no, key, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END::BIGINT AS count_value FROM (SELECT file_name, line_no, f[1] AS key, f[2] AS value FROM (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM saved_stages WHERE regexp_full_match(stage_dir, '[^/]*/photo_counts') AND starts_with(file_name, 'part'))
 WHERE len(f) >= 2) WHERE CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END IS NOT NULL)
