WITH days AS (
    SELECT check_name, make_timestamp(epoch_us(checked_at))::DATE AS check_date, count(*) AS results,
           count(*) FILTER (NOT passed) AS failures, sum(failed_records)::BIGINT AS failed_records
    FROM {{final_check_results}} GROUP BY ALL
), spells AS (
    SELECT *, count(*) FILTER (failures = 0) OVER (PARTITION BY check_name ORDER BY check_date) AS spell
    FROM days
)
SELECT * EXCLUDE (spell),
       count(*) FILTER (failures > 0)
       OVER (PARTITION BY check_name, spell ORDER BY check_date) AS failing_streak
FROM spells
