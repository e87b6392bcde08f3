-- Slots reported more than once within one scrape.
SELECT course_name, source_channel, tee_date, tee_time, scrape_timestamp,
       COUNT(*)::BIGINT AS copies, COUNT(DISTINCT price)::BIGINT AS distinct_prices,
       MIN(price) AS min_price, MAX(price) AS max_price,
       CASE WHEN COUNT(DISTINCT COALESCE(CAST(price AS VARCHAR), '<null>')) = 1 THEN 'EXACT' ELSE 'CONFLICT' END AS kind
FROM tee_sightings WHERE scrape_timestamp IS NOT NULL
GROUP BY course_name, source_channel, tee_date, tee_time, scrape_timestamp
HAVING COUNT(*) > 1
