-- Occupancy of slots by their first price relative to the day's mean first price.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
  WHERE s.tee_date >= DATE '2026-02-03'
),
keyed AS (
  SELECT * FROM canon
  WHERE course_name IS NOT NULL AND source_channel IS NOT NULL AND tee_date IS NOT NULL
),
slots AS (
  SELECT course_name, source_channel, tee_date, tee_time, MAX(scrape_timestamp) AS last_seen,
         arg_min(price, {'t': scrape_timestamp, 'p': price})
           FILTER (WHERE price IS NOT NULL AND scrape_timestamp IS NOT NULL) AS first_price
  FROM keyed GROUP BY course_name, source_channel, tee_date, tee_time
),
days AS (
  SELECT course_name, source_channel, tee_date, MAX(last_seen) AS last_scrape,
         ROUND(AVG(first_price)::DECIMAL(38,9), 9)::DOUBLE AS mean_first
  FROM slots GROUP BY course_name, source_channel, tee_date
),
rel AS (
  SELECT s.course_name,
         CASE WHEN s.last_seen < d.last_scrape THEN 1 ELSE 0 END AS occupied,
         s.first_price / NULLIF(d.mean_first, 0) AS r
  FROM slots s JOIN days d USING (course_name, source_channel, tee_date)
)
SELECT course_name,
       CASE WHEN r IS NULL THEN 'unknown' WHEN r < 0.90 THEN 'below_90' WHEN r < 0.97 THEN '90_97'
            WHEN r <= 1.03 THEN '97_103' WHEN r < 1.10 THEN '103_110' ELSE 'above_110' END AS price_band,
       COUNT(*)::BIGINT AS slots, SUM(occupied)::BIGINT AS occupied,
       ROUND((SUM(occupied) * 100.0 / COUNT(*))::DECIMAL(38,9), 2)::DOUBLE AS occupancy_percent
FROM rel GROUP BY ALL
