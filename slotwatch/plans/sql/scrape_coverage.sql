-- Scraper coverage per course, channel and scrape day.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
)
SELECT course_name, source_channel, CAST(scrape_timestamp AS DATE) AS as_of_date,
       COUNT(DISTINCT scrape_timestamp)::BIGINT AS scrapes, COUNT(DISTINCT tee_date)::BIGINT AS tee_dates,
       COUNT(*)::BIGINT AS sightings, MIN(scrape_timestamp) AS first_scrape, MAX(scrape_timestamp) AS last_scrape
FROM canon WHERE course_name IS NOT NULL AND scrape_timestamp IS NOT NULL
GROUP BY ALL
