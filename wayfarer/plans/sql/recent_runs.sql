-- The ten newest audit rows with a health flag.
SELECT CAST(row_number() OVER (ORDER BY ran_at DESC NULLS LAST, run_id DESC) AS INTEGER) AS pos,
       run_id, source, status, rows_upserted, error_msg, ran_at, coalesce(status IN ('ok', 'success'), false) AS healthy
FROM pipeline_runs ORDER BY ran_at DESC NULLS LAST, run_id DESC LIMIT 10
