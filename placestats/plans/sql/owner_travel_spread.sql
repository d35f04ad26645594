-- Countries and locality paths per photographer.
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
), j AS (
  SELECT ph.owner, nullif(d.seg[1], '') AS country, CASE WHEN len(d.seg) >= 3 THEN d.seg[1] || '/' || d.seg[2] || '/' || d.seg[3] END AS lk
  FROM photos ph JOIN d USING (place_id) WHERE ph.owner != ''
), home AS (SELECT owner, country FROM (
  SELECT owner, country, row_number() OVER (PARTITION BY owner ORDER BY count(*) DESC, country) AS rn FROM j WHERE country IS NOT NULL GROUP BY 1, 2)
  WHERE rn = 1)
SELECT j.owner, count(DISTINCT j.country) AS country_count, count(DISTINCT lk) AS locality_count, count(*) AS photo_count, home.country AS home_country
FROM j LEFT JOIN home ON j.owner = home.owner GROUP BY j.owner, home.country
