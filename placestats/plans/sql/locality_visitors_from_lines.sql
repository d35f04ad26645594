-- Report B from delivered lines.
WITH photos AS (SELECT photo_id, owner, tags, date_taken, place_id, accuracy FROM (SELECT file_name, line_no, received_at, line, f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS accuracy
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed) WHERE len(f) >= 5)),
places AS (SELECT place_id, woeid, latitude, longitude, place_name, place_type_id, place_url FROM (SELECT file_name, line_no, received_at, line, f[1] AS place_id,
       CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS woeid,
       CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS longitude,
       f[5] AS place_name, f[6] AS place_type_id, f[7] AS place_url
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM place_feed) WHERE len(f) >= 7)),
u AS (
  SELECT place_id, place_name, place_url, regexp_replace(place_type_id, '\s', '', 'g') AS t
  FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
), d AS (
  SELECT place_id, place_name, place_url, t FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) AS rn FROM u)
  WHERE rn = 1
), v AS (
  SELECT d.place_url,
         CASE WHEN d.t = '22' THEN regexp_replace(d.place_url, '/[^/]*$', '') ELSE d.place_url END AS locality_url,
         coalesce(ph.owner, '') AS owner
  FROM photos ph JOIN d USING (place_id)
), top AS (
  SELECT locality_url FROM v GROUP BY 1 ORDER BY count(*) DESC, locality_url LIMIT 10
), s AS (
  SELECT place_url, owner, string_split(regexp_replace(place_url, '^/+|/+$', '', 'g'), '/') AS seg
  FROM v WHERE owner != '' AND locality_url IN (SELECT locality_url FROM top)
), pu AS (
  SELECT DISTINCT seg[1] || '/' || seg[2] || '/' || seg[3] AS locality_key, place_url, seg[-1] AS place, owner
  FROM s WHERE len(seg) >= 3
), pc AS (
  SELECT locality_key, place_url, place, count(*) AS user_count FROM pu GROUP BY 1, 2, 3
), lc AS (
  SELECT locality_key, count(DISTINCT owner) AS user_count FROM pu WHERE length(owner) >= 2 GROUP BY 1
), br AS (
  SELECT locality_key, list(struct_pack(place := place, user_count := user_count) ORDER BY place_url) AS places
  FROM pc GROUP BY 1
)
SELECT locality_key, split_part(locality_key, '/', 1) AS country, split_part(locality_key, '/', 3) AS locality,
       lc.user_count, br.places
FROM lc JOIN br USING (locality_key) ORDER BY locality_key

