-- Price changes between consecutive priced scrapes of each slot.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
),
sp AS (
  SELECT course_name, source_channel, tee_date, tee_time, scrape_timestamp, AVG(price) AS price
  FROM canon WHERE course_name IS NOT NULL AND source_channel IS NOT NULL AND tee_date IS NOT NULL
    AND scrape_timestamp IS NOT NULL AND price IS NOT NULL
  GROUP BY ALL
),
lagged AS (
  SELECT *, LAG(scrape_timestamp) OVER w AS previous_scrape, LAG(price) OVER w AS previous_price
  FROM sp WINDOW w AS (PARTITION BY course_name, source_channel, tee_date, tee_time ORDER BY scrape_timestamp)
)
SELECT course_name, source_channel, tee_date, tee_time, scrape_timestamp, previous_scrape, previous_price, price,
       price - previous_price AS change
FROM lagged WHERE previous_scrape IS NOT NULL AND price <> previous_price
