SELECT envelope_id, payload
FROM record
