SELECT transactionId, count(*) AS records, count(DISTINCT envelope_id) AS envelopes,
    count(DISTINCT body) AS versions,
    min(enqueued_at) AS first_enqueued, max(enqueued_at) AS last_enqueued,
    CASE WHEN versions > 1 THEN 'changed' WHEN envelopes > 1 THEN 'resent'
        ELSE 'captured_twice' END AS cause
FROM record
WHERE transactionId IS NOT NULL
GROUP BY transactionId
HAVING records > 1
