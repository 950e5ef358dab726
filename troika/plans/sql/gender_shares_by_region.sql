-- Men and women counts and shares per login region.
WITH u AS (
  SELECT login_region, count(user_id) AS user_cnt,
         count(*) FILTER (WHERE gender = 1) AS men_cnt, count(*) FILTER (WHERE gender = 2) AS women_cnt
  FROM demography GROUP BY login_region
)
SELECT login_region, user_cnt, men_cnt, women_cnt,
       CASE WHEN user_cnt > 0 THEN CAST((200 * men_cnt + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 END AS men_share,
       CASE WHEN user_cnt > 0 THEN CAST((200 * women_cnt + user_cnt) // (2 * user_cnt) AS DOUBLE) / 100 END AS women_share
FROM u
