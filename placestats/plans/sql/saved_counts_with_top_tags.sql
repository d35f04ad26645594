-- Report A's final stage on saved counts and histograms.
SELECT locality, photo_count, top_tags FROM
 (SELECT key AS locality, sum(count_value)::BIGINT AS photo_count FROM (SELECT file_name, line_no, key, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END::BIGINT AS count_value FROM (SELECT file_name, line_no, f[1] AS key, f[2] AS value FROM (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM saved_stages WHERE regexp_full_match(stage_dir, '[^/]*/photo_counts') AND starts_with(file_name, 'part'))
 WHERE len(f) >= 2) WHERE CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS INTEGER) END IS NOT NULL) GROUP BY 1) JOIN (SELECT locality, list(struct_pack(tag := tag, tag_count := tag_count) ORDER BY tag_count DESC, tag) AS top_tags
 FROM (SELECT *, row_number() OVER (PARTITION BY locality ORDER BY tag_count DESC, tag) AS rn FROM (SELECT key AS locality, tag, sum(n)::BIGINT AS tag_count FROM (SELECT key, p[1] AS tag, CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END::BIGINT AS n FROM (
  SELECT key, string_split(e, '::') AS p FROM (SELECT key, unnest(string_split(value, ',')) AS e FROM (SELECT file_name, line_no, f[1] AS key, f[2] AS value FROM (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM saved_stages WHERE regexp_full_match(stage_dir, '[^/]*/tag_histograms') AND starts_with(file_name, 'part'))
 WHERE len(f) >= 2)) WHERE e != '')
 WHERE len(p) >= 2 AND CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END IS NOT NULL) GROUP BY 1, 2)) WHERE rn <= 10 GROUP BY 1) USING (locality)
ORDER BY photo_count DESC, locality LIMIT 50
