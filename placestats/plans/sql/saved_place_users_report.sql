-- Report B's final stages on saved place user sets.
WITH pu AS (
  SELECT DISTINCT seg[1] || '/' || seg[2] || '/' || seg[3] AS locality_key, place_url, seg[-1] AS place, owner FROM (
    SELECT key AS place_url, unnest(string_split(value, ',')) AS owner,
           string_split(regexp_replace(key, '^/+|/+$', '', 'g'), '/') AS seg FROM (SELECT file_name, line_no, f[1] AS key, f[2] AS value FROM (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM saved_stages WHERE regexp_full_match(stage_dir, '[^/]*/place_users') AND starts_with(file_name, 'part'))
 WHERE len(f) >= 2))
  WHERE owner != '' AND len(seg) >= 3
), pc AS (SELECT locality_key, place_url, place, count(*) AS user_count FROM pu GROUP BY 1, 2, 3)
, lc AS (SELECT locality_key, count(DISTINCT owner) AS user_count FROM pu WHERE length(owner) >= 2 GROUP BY 1)
, br AS (SELECT locality_key, list(struct_pack(place := place, user_count := user_count) ORDER BY place_url) AS places FROM pc GROUP BY 1)
SELECT locality_key, split_part(locality_key, '/', 1) AS country, split_part(locality_key, '/', 3) AS locality, lc.user_count, br.places
FROM lc JOIN br USING (locality_key) ORDER BY locality_key
