-- messages: first_captured
WITH vectors AS (
    SELECT s.mid, s.pricing_idx,
        list(s.label ORDER BY s.service_idx, s.annotation_idx) AS table_names,
        list(number ORDER BY s.service_idx, s.annotation_idx) AS table_rows
    FROM selected AS s
    LEFT JOIN (FROM row_value WHERE value_idx = 0) USING (mid, pricing_idx, service_idx, annotation_idx)
    WHERE s.is_row
    GROUP BY ALL
),
with_leg AS (
    SELECT *, terms.segments[seg_idx + 1].legs[seg_seatMaps_idx + 1] AS own_leg
    FROM offer_row JOIN pricing USING (mid, pricing_idx) LEFT JOIN vectors USING (mid, pricing_idx)
)
SELECT transactionId, passengerId, seg_idx, seg_seatMaps_idx, pricing_idx, resp_pricing_pricingId,
    own_leg.*, coalesce(table_names, []) AS table_names, coalesce(table_rows, []) AS table_rows
FROM with_leg
