-- Delivered lines short of fields.
SELECT 'photo' AS source, file_name, line_no, len(f)::INTEGER AS field_count,
       CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN 'empty' ELSE 'short' END AS reason, line
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed) WHERE len(f) < 5
UNION ALL
SELECT 'place', file_name, line_no, len(f)::INTEGER,
       CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN 'empty' ELSE 'short' END, line
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM place_feed) WHERE len(f) < 7
