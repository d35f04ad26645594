-- Saved tag histograms merged per locality and tag.
SELECT * FROM (SELECT key AS locality, tag, sum(n)::BIGINT AS tag_count FROM (SELECT key, p[1] AS tag, CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END::BIGINT AS n FROM (
  SELECT key, string_split(e, '::') AS p FROM (SELECT key, unnest(string_split(value, ',')) AS e FROM (SELECT file_name, line_no, f[1] AS key, f[2] AS value FROM (
  SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM saved_stages WHERE regexp_full_match(stage_dir, '[^/]*/tag_histograms') AND starts_with(file_name, 'part'))
 WHERE len(f) >= 2)) WHERE e != '')
 WHERE len(p) >= 2 AND CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END IS NOT NULL) GROUP BY 1, 2)
