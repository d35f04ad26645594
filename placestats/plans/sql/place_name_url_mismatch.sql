-- Usable places whose name and URL hierarchies disagree.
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
), x AS (
  SELECT place_id, place_name, place_url, len(string_split(place_name, ','))::INTEGER AS name_depth,
         (CASE WHEN regexp_replace(place_url, '^/+|/+$', '', 'g') = '' THEN 0 ELSE len(seg) END)::INTEGER AS url_depth,
         trim(split_part(place_name, ',', 1)) AS name_leaf, url_decode(replace(seg[-1], '+', ' ')) AS url_leaf
  FROM d)
SELECT * FROM x WHERE name_depth != url_depth OR name_leaf IS DISTINCT FROM url_leaf
