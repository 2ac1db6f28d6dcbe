-- The streamed alert table equals the batch upsert over all payloads.
SELECT * FROM {{ingest_train_alerts}}
