-- Place filter stage of report B.
SELECT place_id, place_url, regexp_replace(place_type_id, '\s', '', 'g') AS place_type_id
FROM places WHERE regexp_replace(place_type_id, '\s', '', 'g') IN ('7', '22')
