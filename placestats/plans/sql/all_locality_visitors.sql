-- Report B for every locality path.
WITH u AS (
  SELECT place_id, place_name, place_url, regexp_replace(place_type_id, '\s', '', 'g') AS t
  FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
), d AS (
  SELECT place_id, place_name, place_url, t,
         CASE WHEN t = '22' THEN regexp_replace(place_name, '^[^,]*, ?', '') ELSE place_name END AS locality,
         CASE WHEN t = '22' THEN regexp_replace(place_url, '/[^/]*$', '') ELSE place_url END AS locality_url,
         string_split(replace(lower(place_name), ' ', ''), ',') AS tok,
         string_split(regexp_replace(place_url, '^/+|/+$', '', 'g'), '/') AS seg
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) AS rn FROM u)
  WHERE rn = 1
), v AS (
  SELECT ph.photo_id, d.place_url, d.locality_url, coalesce(ph.owner, '') AS owner, d.seg
  FROM photos ph JOIN d USING (place_id)
), pu AS (
  SELECT DISTINCT seg[1] || '/' || seg[2] || '/' || seg[3] AS locality_key, place_url, seg[-1] AS place, owner
  FROM v WHERE owner != '' AND len(seg) >= 3
)
, pc AS (SELECT locality_key, place_url, place, count(*) AS user_count FROM pu GROUP BY 1, 2, 3)
, lc AS (SELECT locality_key, count(DISTINCT owner) AS user_count FROM pu WHERE length(owner) >= 2 GROUP BY 1)
, br AS (SELECT locality_key, list(struct_pack(place := place, user_count := user_count) ORDER BY place_url) AS places FROM pc GROUP BY 1)
SELECT locality_key, split_part(locality_key, '/', 1) AS country, split_part(locality_key, '/', 3) AS locality,
       lc.user_count, br.places
FROM lc JOIN br USING (locality_key)
