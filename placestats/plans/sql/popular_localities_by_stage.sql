-- Lines of report A's saved stages: the join, photo counts and top tags per locality.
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
  SELECT regexp_replace(locality, '[\t\r\n]', ' ', 'g') AS key, CASE WHEN tags = '' THEN ' '
         ELSE list_aggregate(list_transform(clean, lambda x: regexp_replace(x, '[\t\r\n]', ' ', 'g') || ' '), 'string_agg', '') END AS value
  FROM (SELECT ph.photo_id, d.locality, coalesce(ph.tags, '') AS tags, list_filter(list_filter(string_split(coalesce(ph.tags, ''), ' '), lambda x: x != ''),
          lambda x: NOT (split_part(coalesce(ph.date_taken, ''), '-', 1) != '' AND contains(x, split_part(coalesce(ph.date_taken, ''), '-', 1)))
                    AND NOT list_contains(d.tok, lower(x))) AS clean
      FROM photos ph JOIN d USING (place_id)
)), lines AS (
  SELECT key, coalesce(value, '') AS value FROM j
), tags AS (
  SELECT * FROM (SELECT key, tag, count(*) AS n FROM (SELECT key, unnest(string_split(value, ' ')) AS tag FROM lines)
                 WHERE regexp_full_match(tag, '[\x00-\x7F]+') GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, tag) <= 10
)
SELECT 'join', key, value FROM lines
UNION ALL SELECT 'counts', key, count(*)::VARCHAR FROM lines WHERE value != '' GROUP BY key
UNION ALL SELECT 'top_tags', key, string_agg(tag || '::' || n || ',', '' ORDER BY n DESC, tag) FROM tags GROUP BY key
