-- Demography rows per price-side city through the distinct city map pairs.
SELECT p.rs_city_id, count(*) AS user_cnt
FROM demography d JOIN (SELECT DISTINCT ok_city_id, rs_city_id FROM city_map) p ON d.city_id = p.ok_city_id
GROUP BY p.rs_city_id
