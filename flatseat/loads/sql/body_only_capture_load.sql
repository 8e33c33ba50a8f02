-- messages: identified
WITH placed AS (
    SELECT capture_file, envelope_id,
        row_number() OVER (PARTITION BY capture_file ORDER BY envelope_id) - 1 AS record_no,
        try_strptime(
            regexp_extract(capture_file, '/(\d{4}/\d\d/\d\d/\d{6})(\.avro)?$', 1), '%Y/%m/%d/%H%M%S'
        ) AS captured_at,
        CASE WHEN captured_at IS NOT NULL THEN record.transactionId END AS id
    FROM record
),
judged AS (
    SELECT *,
        CASE
            WHEN id IS NULL THEN 'quarantined'
            WHEN 1 = row_number() OVER (
                PARTITION BY id ORDER BY captured_at DESC, capture_file DESC, record_no DESC
            ) THEN 'current'
            ELSE 'superseded'
        END AS status
    FROM placed
),
figures AS (
    SELECT mid, count(*) AS flat_rows, sum(price) AS price_sum
    FROM offer_row JOIN pricing USING (mid, pricing_idx)
    GROUP BY mid
)
SELECT capture_file, record_no, captured_at, status, id AS transactionId,
    coalesce(flat_rows, 0) AS flat_rows, coalesce(price_sum, 0)::DECIMAL(22, 2) AS price_sum
FROM judged
LEFT JOIN figures ON mid = envelope_id AND status = 'current'
