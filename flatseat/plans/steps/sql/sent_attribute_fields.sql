-- messages: captured
SELECT envelope_id, attribute_idx, attribute_key,
    a.value_numbervalue AS number_value, a.value_stringvalue AS string_value
FROM offer_envelopes JOIN attribute ON mid = envelope_id
