-- Place table with the latest delivery of each place id merged in.
WITH r AS (SELECT file_name, line_no, received_at, line, f[1] AS place_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS woeid,
       CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS longitude,
       f[5] AS place_name, f[6] AS place_type_id, f[7] AS place_url
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM place_feed) WHERE len(f) >= 7),
latest AS (SELECT place_id, woeid, latitude, longitude, place_name, place_type_id, place_url FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM r) WHERE rn = 1)
SELECT place_id, woeid, latitude, longitude, place_name, place_type_id, place_url FROM places WHERE place_id NOT IN (SELECT place_id FROM latest)
UNION ALL SELECT * FROM latest
