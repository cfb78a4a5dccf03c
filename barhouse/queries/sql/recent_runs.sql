SELECT log_id, (row_number() OVER (ORDER BY run_started_at DESC, log_id DESC))::INT AS position,
       * EXCLUDE (log_id, micros)
FROM {{run_durations}}
QUALIFY position <= 10
