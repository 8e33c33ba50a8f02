SELECT message_id, received_at, transaction_id, account_codes, display_currency, merchandising_pos,
    sales_city, transaction_id AS transactionId, display_currency AS displayCurrency,
    merchandising_pos AS merchandisingPos, sales_city AS salesCity
FROM offer_messages
