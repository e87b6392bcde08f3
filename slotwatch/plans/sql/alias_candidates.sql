-- Unaliased spellings equal to a known name up to case and surrounding spaces.
WITH known AS (
  SELECT raw_name AS name, canonical_name AS target FROM course_aliases
  UNION ALL
  SELECT course_name, course_name FROM course_roster
),
spellings AS (
  SELECT course_name AS raw_name, COUNT(*)::BIGINT AS sightings FROM tee_sightings
  WHERE course_name IS NOT NULL GROUP BY course_name
)
SELECT s.raw_name, MIN(k.target) AS suggested_canonical, COUNT(DISTINCT k.target) > 1 AS ambiguous, s.sightings
FROM spellings s JOIN known k
  ON lower(regexp_replace(s.raw_name, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(k.name, '^\s+|\s+$', '', 'g'))
WHERE s.raw_name NOT IN (SELECT name FROM known)
GROUP BY s.raw_name, s.sightings
