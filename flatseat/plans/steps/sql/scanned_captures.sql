SELECT * EXCLUDE (body), coalesce(octet_length(body), 0) AS body_bytes, sha256(body) AS body_sha256
FROM offer_envelopes
