-- Price statistics by days of lead time.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
)
SELECT course_name, source_channel, date_diff('day', CAST(scrape_timestamp AS DATE), tee_date)::INTEGER AS lead_days,
       COUNT(*)::BIGINT AS sightings, AVG(price) AS avg_price, MIN(price) AS min_price, MAX(price) AS max_price
FROM canon WHERE course_name IS NOT NULL AND source_channel IS NOT NULL AND scrape_timestamp IS NOT NULL
  AND tee_date IS NOT NULL AND price IS NOT NULL
GROUP BY ALL
