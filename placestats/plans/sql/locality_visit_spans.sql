-- Visit span per photographer and locality URL.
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
)
SELECT owner, locality_url, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS day_count, count(*) AS photo_count FROM (
  SELECT ph.owner, d.locality_url, (CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END) AS day FROM photos ph JOIN d USING (place_id) WHERE ph.owner != '')
WHERE day IS NOT NULL GROUP BY 1, 2
