-- Distinct photographers per locality path, place and year taken.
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
), pu AS (
  SELECT DISTINCT d.seg[1] || '/' || d.seg[2] || '/' || d.seg[3] AS k, year((CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END))::INTEGER AS year, d.place_url, d.seg[-1] AS place, ph.owner
  FROM photos ph JOIN d USING (place_id) WHERE ph.owner != '' AND len(d.seg) >= 3
), lc AS (
  SELECT k, year, count(DISTINCT owner) AS n FROM pu WHERE length(owner) >= 2 AND year IS NOT NULL GROUP BY 1, 2
), pc AS (
  SELECT k, year, place_url, place, count(*) AS n FROM pu GROUP BY 1, 2, 3, 4
), br AS (
  SELECT k, year, list(struct_pack(place := place, user_count := n) ORDER BY place_url) AS places FROM pc GROUP BY 1, 2
)
SELECT k, year, split_part(k, '/', 1), split_part(k, '/', 3), lc.n, br.places FROM lc JOIN br USING (k, year)
