-- Roster price history in long form.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
  WHERE s.tee_date BETWEEN DATE '2026-02-03' AND DATE '2026-03-20'
),
history AS (
  SELECT course_name, tee_date, AVG(price) AS avg_price FROM canon GROUP BY course_name, tee_date
),
hlong AS (
  SELECT h.course_name, h.tee_date, h.avg_price,
         CASE WHEN h.course_name = 'cobalt_mesa_golf_club' THEN 'self' ELSE h.course_name END AS course_label,
         strftime(h.tee_date, '%A %b %d') AS date_label
  FROM history h WHERE h.course_name IN (SELECT course_name FROM course_roster)
)
SELECT * FROM hlong
