-- Report A over the photos with the latest delivery of each photo id merged in.
WITH r AS (SELECT file_name, line_no, received_at, line, f[1] AS photo_id, f[2] AS owner, f[3] AS tags, f[4] AS date_taken, f[5] AS place_id,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS accuracy
FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed) WHERE len(f) >= 5),
latest AS (SELECT photo_id, owner, tags, date_taken, place_id, accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY photo_id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM r) WHERE rn = 1),
merged AS (
SELECT photo_id, owner, tags, date_taken, place_id, accuracy FROM photos WHERE photo_id NOT IN (SELECT photo_id FROM latest)
UNION ALL SELECT * FROM latest
), u AS (
  SELECT place_id, place_name, place_url, regexp_replace(place_type_id, '\s', '', 'g') AS t
  FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
), d AS (
  SELECT place_id, place_name, place_url, t FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY place_url DESC, place_name DESC, t DESC) AS rn FROM u)
  WHERE rn = 1
), j AS (
  SELECT CASE WHEN d.t = '22' THEN regexp_replace(d.place_name, '^[^,]*, ?', '') ELSE d.place_name END AS locality,
         coalesce(ph.tags, '') AS tags,
         split_part(coalesce(ph.date_taken, ''), '-', 1) AS yr,
         string_split(replace(lower(d.place_name), ' ', ''), ',') AS tok
  FROM merged ph JOIN d USING (place_id)
), c AS (
  SELECT locality, tags,
         list_filter(list_filter(string_split(tags, ' '), lambda x: x != ''),
                     lambda x: NOT (yr != '' AND contains(x, yr)) AND NOT list_contains(tok, lower(x))) AS clean
  FROM j
), counts AS (
  SELECT locality, count(*) AS photo_count FROM c WHERE tags = '' OR len(clean) > 0 GROUP BY 1
), hist AS (
  SELECT locality, tag, count(*) AS tag_count
  FROM (SELECT locality, unnest(clean) AS tag FROM c)
  WHERE regexp_full_match(tag, '[\x00-\x7F]+') GROUP BY 1, 2
), top AS (
  SELECT locality, list(struct_pack(tag := tag, tag_count := tag_count) ORDER BY tag_count DESC, tag) AS top_tags
  FROM (SELECT *, row_number() OVER (PARTITION BY locality ORDER BY tag_count DESC, tag) AS rn FROM hist)
  WHERE rn <= 10 GROUP BY 1
)
SELECT locality, photo_count, top_tags FROM counts JOIN top USING (locality)
ORDER BY photo_count DESC, locality LIMIT 50
