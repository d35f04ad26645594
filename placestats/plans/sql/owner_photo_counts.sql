-- Activity per photographer.
WITH us AS (SELECT DISTINCT place_id FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22'))
SELECT ph.owner, count(*) AS photo_count, count(DISTINCT ph.photo_id) AS distinct_photos, count(us.place_id) AS placed_count,
       count(DISTINCT us.place_id) AS place_count, min((CASE WHEN (CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END) IS NOT NULL THEN timezone('UTC',
   CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN strptime(replace(substr(ph.date_taken, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
        ELSE (CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END)::TIMESTAMP END) END)) AS first_taken, max((CASE WHEN (CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END) IS NOT NULL THEN timezone('UTC',
   CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN strptime(replace(substr(ph.date_taken, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S')
        ELSE (CASE WHEN regexp_matches(ph.date_taken, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')) >= 1900 THEN try_strptime(substr(ph.date_taken, 1, 10), '%Y-%m-%d')::DATE END)::TIMESTAMP END) END)) AS last_taken
FROM photos ph LEFT JOIN us ON ph.place_id = us.place_id WHERE ph.owner != '' GROUP BY 1
