-- Tee times seen, new and gone at each scrape of a series.
WITH canon AS (
  SELECT COALESCE(a.canonical_name, s.course_name) AS course_name,
         s.source_channel, s.scrape_timestamp, s.tee_date, s.tee_time, s.price
  FROM tee_sightings s LEFT JOIN course_aliases a ON s.course_name = a.raw_name
),
keyed AS (SELECT * FROM canon WHERE course_name IS NOT NULL AND source_channel IS NOT NULL
          AND tee_date IS NOT NULL AND scrape_timestamp IS NOT NULL),
snap AS (SELECT DISTINCT course_name, source_channel, tee_date, scrape_timestamp, tee_time FROM keyed),
num AS (
  SELECT course_name, source_channel, tee_date, scrape_timestamp,
         ROW_NUMBER() OVER (PARTITION BY course_name, source_channel, tee_date ORDER BY scrape_timestamp) AS k
  FROM (SELECT DISTINCT course_name, source_channel, tee_date, scrape_timestamp FROM keyed)
),
snapk AS (SELECT s.*, n.k FROM snap s JOIN num n USING (course_name, source_channel, tee_date, scrape_timestamp)),
pairs AS (
  SELECT cur.course_name, cur.source_channel, cur.tee_date, cur.scrape_timestamp, cur.k, prev.scrape_timestamp AS prev_ts
  FROM num cur LEFT JOIN num prev
    ON prev.course_name = cur.course_name AND prev.source_channel = cur.source_channel
   AND prev.tee_date = cur.tee_date AND prev.k = cur.k - 1
)
SELECT p.course_name, p.source_channel, p.tee_date, p.scrape_timestamp,
       (SELECT COUNT(*) FROM snapk a WHERE a.course_name = p.course_name AND a.source_channel = p.source_channel
          AND a.tee_date = p.tee_date AND a.k = p.k)::BIGINT AS slots_seen,
       (SELECT COUNT(*) FROM snapk a WHERE a.course_name = p.course_name AND a.source_channel = p.source_channel
          AND a.tee_date = p.tee_date AND a.k = p.k
          AND NOT EXISTS (SELECT 1 FROM snapk b WHERE b.course_name = a.course_name AND b.source_channel = a.source_channel
                          AND b.tee_date = a.tee_date AND b.k = a.k - 1 AND b.tee_time IS NOT DISTINCT FROM a.tee_time))::BIGINT AS slots_new,
       (SELECT COUNT(*) FROM snapk b WHERE p.prev_ts IS NOT NULL AND b.course_name = p.course_name
          AND b.source_channel = p.source_channel AND b.tee_date = p.tee_date AND b.k = p.k - 1
          AND NOT EXISTS (SELECT 1 FROM snapk a WHERE a.course_name = b.course_name AND a.source_channel = b.source_channel
                          AND a.tee_date = b.tee_date AND a.k = p.k AND a.tee_time IS NOT DISTINCT FROM b.tee_time))::BIGINT AS slots_gone
FROM pairs p
