-- Ten top rankable tags of every locality.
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
), hist AS (
  SELECT locality, tag, count(*) AS tag_count FROM (
    SELECT d.locality, unnest(list_filter(list_filter(string_split(coalesce(ph.tags, ''), ' '), lambda x: x != ''),
          lambda x: NOT (split_part(coalesce(ph.date_taken, ''), '-', 1) != '' AND contains(x, split_part(coalesce(ph.date_taken, ''), '-', 1)))
                    AND NOT list_contains(d.tok, lower(x)))) AS tag FROM photos ph JOIN d USING (place_id))
  WHERE regexp_full_match(tag, '[\x00-\x7F]+') GROUP BY 1, 2
)
SELECT locality, list(struct_pack(tag := tag, tag_count := tag_count) ORDER BY tag_count DESC, tag) AS top_tags
FROM (SELECT *, row_number() OVER (PARTITION BY locality ORDER BY tag_count DESC, tag) AS rn FROM hist)
WHERE rn <= 10 GROUP BY 1
