-- Place ids used by photos but absent from places.
SELECT place_id, count(*) AS photo_count, count(DISTINCT CASE WHEN owner != '' THEN owner END) AS user_count
FROM photos WHERE place_id NOT IN (SELECT place_id FROM places) GROUP BY 1
