-- Mean raw price per course and service date over the history window.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
  WHERE s.tee_date BETWEEN DATE '2026-02-03' AND DATE '2026-03-20'
)
SELECT course_name, tee_date, AVG(price) AS avg_price FROM canon GROUP BY course_name, tee_date
