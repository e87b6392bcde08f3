-- One row per slot over all sightings; null key values form their own groups.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
)
SELECT course_name, source_channel, tee_date, tee_time,
       MIN(scrape_timestamp) AS first_seen_at, MAX(scrape_timestamp) AS last_seen_at,
       COUNT(DISTINCT scrape_timestamp)::BIGINT AS scrape_count,
       AVG(price) AS avg_slot_price, MIN(price) AS min_slot_price, MAX(price) AS max_slot_price,
       date_sub('minute', MIN(scrape_timestamp), MAX(scrape_timestamp))::BIGINT AS minutes_available
FROM canon GROUP BY course_name, source_channel, tee_date, tee_time
