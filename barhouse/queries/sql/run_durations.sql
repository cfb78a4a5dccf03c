SELECT *, epoch_us(run_ended_at) - epoch_us(run_started_at) AS micros,
       sign(micros) * ((abs(micros) + 500000) // 1000000) AS duration_seconds
FROM ingestion_log
