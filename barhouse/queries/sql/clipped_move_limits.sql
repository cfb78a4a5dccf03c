WITH RECURSIVE passes AS (
    SELECT sector, 0 AS rounds, count(*) AS total, list(daily_return::DOUBLE) AS remaining
    FROM {{sector_returns}} GROUP BY sector HAVING count(*) >= 2
    UNION ALL
    SELECT sector, rounds + 1, total, inside
    FROM (SELECT *, [value FOR value IN remaining IF abs(value - mean) <= 3 * deviation] AS inside
          FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation
                FROM passes))
    WHERE deviation > 0 AND len(inside) < len(remaining)
)
SELECT sector, rounds, len(remaining) AS kept, total - kept AS discarded,
       list_avg(remaining) - 3 * list_stddev_samp(remaining) AS lower_limit,
       list_avg(remaining) + 3 * list_stddev_samp(remaining) AS upper_limit
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY sector)
