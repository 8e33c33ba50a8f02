SELECT * EXCLUDE (body)
FROM offer_envelopes
