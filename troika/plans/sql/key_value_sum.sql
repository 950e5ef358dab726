-- Per-key sums of integer values in tab-separated lines.
WITH s AS (SELECT trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS line FROM pair_lines),
k AS (SELECT substr(line, 1, position(chr(9) IN line) - 1) AS pair_key,
             trim(substr(line, position(chr(9) IN line) + 1), ' ' || chr(9) || chr(10) || chr(13)) AS rest
      FROM s WHERE position(chr(9) IN line) > 1),
t AS (SELECT pair_key, sum(CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS BIGINT) END) AS total FROM k GROUP BY pair_key) SELECT pair_key, CAST(total AS BIGINT) AS total FROM t
