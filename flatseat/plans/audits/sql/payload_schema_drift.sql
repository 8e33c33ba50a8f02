WITH seen AS (
    SELECT enqueued_at::DATE AS day, key AS field_name,
        CASE
            WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE 'number'
        END AS json_kind,
        count(DISTINCT envelope_id) AS bodies
    FROM envelope, json_each(doc)
    GROUP BY ALL
)
SELECT *,
    field_name IN (
        'request.transactionId', 'request.criteria.accountCodes',
        'request.criteria.displayCurrency', 'request.criteria.merchandisingPos',
        'request.criteria.salesCity',
        'request.criteria.passengers', 'request.criteria.segments',
        'request.criteria.optionalServiceMatches', 'response.segments', 'response.pricings'
    ) AS declared,
    min(day) OVER (PARTITION BY field_name, json_kind) AS first_day
FROM seen
