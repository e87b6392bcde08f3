-- First and last scrape per course, channel and service date.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
)
SELECT course_name, source_channel, tee_date,
       MIN(scrape_timestamp) AS first_scrape, MAX(scrape_timestamp) AS last_scrape,
       COUNT(DISTINCT scrape_timestamp)::BIGINT AS scrapes,
       (COUNT(DISTINCT tee_time) + MAX(CASE WHEN tee_time IS NULL THEN 1 ELSE 0 END))::BIGINT AS slots
FROM canon GROUP BY course_name, source_channel, tee_date
