-- Photos per locality and hour taken.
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
SELECT locality, hour, count(*) AS photo_count FROM (
  SELECT d.locality, CASE WHEN regexp_full_match(ph.date_taken, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d') IS NOT NULL
                          THEN substr(ph.date_taken, 12, 2)::INTEGER END AS hour
  FROM photos ph JOIN d USING (place_id)) WHERE hour IS NOT NULL GROUP BY 1, 2
