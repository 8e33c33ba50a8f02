SELECT envelope_id,
    transaction_id AS "request-transactionId",
    account_codes AS "request-criteria-accountCodes",
    display_currency AS "request-criteria-displayCurrency",
    merchandising_pos AS "request-criteria-merchandisingPos",
    sales_city AS "request-criteria-salesCity"
FROM offer_envelopes JOIN captured ON mid = envelope_id
