-- Every raw spelling with its canonical name.
SELECT s.course_name AS raw_name, COALESCE(a.canonical_name, s.course_name) AS canonical_name,
       COALESCE(a.raw_name IS NOT NULL, false) AS is_alias, COUNT(*)::BIGINT AS sightings
FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
GROUP BY s.course_name, a.canonical_name, a.raw_name
