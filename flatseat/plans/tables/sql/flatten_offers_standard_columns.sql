-- messages: first_captured
SELECT * EXCLUDE (mid, pricing_idx)
FROM offer_row
