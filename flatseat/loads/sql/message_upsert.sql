WITH version AS (
    SELECT transaction_id, seen_at, mid AS message_id, NULL AS envelope_id, sales_city,
        len(pricings) AS pricings
    FROM archived
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seen_at DESC, mid DESC) = 1
    UNION ALL
    SELECT transaction_id, seen_at, NULL, mid, sales_city, len(pricings) FROM latest_captured
)
SELECT transaction_id AS transactionId,
    CASE
        WHEN count(*) OVER (PARTITION BY transaction_id) = 1
            THEN CASE WHEN message_id IS NULL THEN 'inserted' ELSE 'untouched' END
        ELSE CASE WHEN message_id IS NULL THEN 'updated' ELSE 'stale' END
    END AS action,
    seen_at AS version_at, message_id, envelope_id, sales_city AS salesCity,
    coalesce(pricings, 0)::INT AS pricings
FROM version
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id ORDER BY seen_at DESC, message_id NULLS LAST
)
