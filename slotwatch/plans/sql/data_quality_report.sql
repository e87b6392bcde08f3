-- Validation counts over the raw sightings.
SELECT 'null_course_name' AS "check", COUNT(*) FILTER (WHERE course_name IS NULL)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'null_source_channel' AS "check", COUNT(*) FILTER (WHERE source_channel IS NULL)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'null_scrape_timestamp' AS "check", COUNT(*) FILTER (WHERE scrape_timestamp IS NULL)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'null_tee_date' AS "check", COUNT(*) FILTER (WHERE tee_date IS NULL)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'null_tee_time' AS "check", COUNT(*) FILTER (WHERE tee_time IS NULL)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'null_price' AS "check", COUNT(*) FILTER (WHERE price IS NULL)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'zero_price' AS "check", COUNT(*) FILTER (WHERE price = 0)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'negative_price' AS "check", COUNT(*) FILTER (WHERE price < 0)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'channel_outside_list' AS "check", COUNT(*) FILTER (WHERE source_channel IS NOT NULL AND source_channel NOT IN ('brand', 'golfnow', 'teeoff', 'supremegolf'))::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'tee_time_malformed' AS "check", COUNT(*) FILTER (WHERE tee_time IS NOT NULL AND NOT regexp_full_match(tee_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'course_name_untidy' AS "check", COUNT(*) FILTER (WHERE course_name IS NOT NULL AND (regexp_matches(course_name, '^\s|\s$') OR course_name <> lower(course_name)))::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'scrape_after_service' AS "check", COUNT(*) FILTER (WHERE CAST(scrape_timestamp AS DATE) > tee_date)::BIGINT AS failing, COUNT(*)::BIGINT AS total FROM tee_sightings
UNION ALL
SELECT 'repeated_rows', ((SELECT COUNT(*) FROM tee_sightings) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM tee_sightings)))::BIGINT, (SELECT COUNT(*) FROM tee_sightings)::BIGINT
