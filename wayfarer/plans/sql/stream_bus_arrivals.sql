-- The streamed arrival table equals the batch upsert over all payloads.
SELECT * FROM {{ingest_bus_arrivals}}
