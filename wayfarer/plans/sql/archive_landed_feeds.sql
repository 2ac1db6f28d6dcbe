-- Archived rows per feed and UTC date equal the landed rows.
SELECT feed, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS date, count(*)::BIGINT AS rows
FROM payloads GROUP BY 1, 2
