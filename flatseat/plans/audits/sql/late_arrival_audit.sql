WITH delayed AS (
    SELECT publisher,
        max(enqueued_at) OVER (ORDER BY envelope_id) AS newest,
        epoch_us(newest) - epoch_us(enqueued_at) AS micros
    FROM (SELECT DISTINCT envelope_id, enqueued_at, publisher FROM offer_envelopes)
)
SELECT publisher, count(*) AS envelopes, count(*) FILTER (micros > 0) AS late,
    count(*) FILTER (micros > 3600000000) AS late_over_hour,
    max(micros) // 1000000 AS max_delay_seconds
FROM delayed
GROUP BY publisher
