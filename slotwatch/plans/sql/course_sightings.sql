-- Every sighting of one canonical course.
SELECT s.course_name AS raw_course_name, COALESCE(a.canonical_name, s.course_name) AS course_name,
       s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
WHERE COALESCE(a.canonical_name, s.course_name) = 'marrowby_golf_club_east'
