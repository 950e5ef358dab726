-- User-side cities mapped to several price-side cities or to unlisted ones.
WITH p AS (SELECT DISTINCT ok_city_id, rs_city_id FROM city_map WHERE ok_city_id IS NOT NULL AND rs_city_id IS NOT NULL),
g AS (SELECT ok_city_id, count(*) AS rs_ids,
             count(*) FILTER (WHERE rs_city_id NOT IN (SELECT city_id FROM cities)) AS missing_ids
      FROM p GROUP BY ok_city_id)
SELECT * FROM g WHERE rs_ids >= 2 OR missing_ids >= 1
