-- Long history rows with every roster course's price of the date.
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
),
hwide AS (
  SELECT tee_date,
       MAX(CASE WHEN course_label = 'self' THEN avg_price END) AS self,
       MAX(CASE WHEN course_label = 'ashgrove_prairie_golf_course' THEN avg_price END) AS ashgrove_prairie_golf_course,
       MAX(CASE WHEN course_label = 'hollowfen_golf_club' THEN avg_price END) AS hollowfen_golf_club,
       MAX(CASE WHEN course_label = 'marrowby_golf_club_east' THEN avg_price END) AS marrowby_golf_club_east,
       MAX(CASE WHEN course_label = 'quillon_ridge_links' THEN avg_price END) AS quillon_ridge_links,
       MAX(CASE WHEN course_label = 'tarrow_creek_golf_course' THEN avg_price END) AS tarrow_creek_golf_course,
       MAX(CASE WHEN course_label = 'vennick_lakes_golf_club' THEN avg_price END) AS vennick_lakes_golf_club
  FROM hlong GROUP BY tee_date
)
SELECT l.course_name, l.tee_date, l.avg_price, l.course_label, l.date_label, w.self, w.ashgrove_prairie_golf_course, w.hollowfen_golf_club, w.marrowby_golf_club_east, w.quillon_ridge_links, w.tarrow_creek_golf_course, w.vennick_lakes_golf_club
FROM hlong l LEFT JOIN hwide w USING (tee_date)
