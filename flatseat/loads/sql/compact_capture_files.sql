SELECT capture_file, count(*) AS records, count(DISTINCT envelope_id) AS envelopes,
    count(*) - count(body) AS null_bodies,
    coalesce(sum(octet_length(body)), 0)::BIGINT AS body_bytes,
    min(enqueued_at) AS first_enqueued, max(enqueued_at) AS last_enqueued,
    count(DISTINCT enqueued_at::DATE) AS days
FROM offer_envelopes
GROUP BY capture_file
