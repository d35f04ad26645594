-- What changes when the photographer with most delivered records is erased.
WITH r AS (
  SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM photo_feed
), o AS (
  SELECT trim(f[2], ' ') AS owner FROM r WHERE len(f) >= 5 AND trim(f[2], ' ') != ''
  GROUP BY f[2] ORDER BY count(*) DESC, f[2] LIMIT 1
), s AS (
  SELECT regexp_matches(stage_dir, '^[^/]*/place_users$') AND file_name LIKE 'part%'
         AND coalesce(list_contains(list_transform(string_split(string_split(line, chr(9))[2], ','), lambda x: trim(x, ' ')),
                                    (SELECT owner FROM o)), false) AS edited
  FROM saved_stages
), p AS (
  SELECT 'photos' AS t, coalesce(trim(owner, ' ') = (SELECT owner FROM o), false) AS gone FROM photos
  UNION ALL SELECT 'photo_feed', coalesce(trim(string_split(line, chr(9))[2], ' ') = (SELECT owner FROM o), false) FROM photo_feed
)
SELECT t, count(*) FILTER (gone), 0, count(*) FILTER (NOT gone) FROM p GROUP BY t
UNION ALL SELECT 'saved_stages', 0, count(*) FILTER (edited), count(*) FROM s
