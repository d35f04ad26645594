-- Place rows per raw type value.
SELECT place_type_id, count(*) AS row_count, count(DISTINCT place_id) AS distinct_places,
       regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22') AS accepted FROM places GROUP BY 1
