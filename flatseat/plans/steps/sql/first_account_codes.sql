SELECT message_id, account_codes[1] AS account_code
FROM offer_messages
