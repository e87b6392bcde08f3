-- The channel that lists each tee time first and its lead over the next channel.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
),
keyed AS (
  SELECT * FROM canon
  WHERE course_name IS NOT NULL AND source_channel IS NOT NULL AND tee_date IS NOT NULL
    AND scrape_timestamp IS NOT NULL AND source_channel IN ('brand', 'golfnow', 'teeoff', 'supremegolf')
),
firsts AS (
  SELECT course_name, source_channel, tee_date, tee_time, MIN(scrape_timestamp) AS f
  FROM keyed GROUP BY course_name, source_channel, tee_date, tee_time
),
ranked AS (
  SELECT *,
         ROW_NUMBER() OVER w AS rn, LEAD(f) OVER w AS nxt,
         COUNT(*) OVER (PARTITION BY course_name, tee_date, tee_time) AS n
  FROM firsts
  WINDOW w AS (PARTITION BY course_name, tee_date, tee_time
               ORDER BY f, CASE source_channel WHEN 'brand' THEN 1 WHEN 'golfnow' THEN 2 WHEN 'teeoff' THEN 3 ELSE 4 END)
)
SELECT course_name, tee_date, tee_time, source_channel AS first_channel, f AS first_listed_at,
       n::BIGINT AS channels_listed, date_sub('minute', f, nxt)::BIGINT AS lead_minutes
FROM ranked WHERE rn = 1
