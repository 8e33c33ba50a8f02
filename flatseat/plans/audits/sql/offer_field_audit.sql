WITH part AS (
    SELECT mid, pricing_idx, -1 AS sign, terms.displaytotal AS text FROM pricing
    UNION ALL SELECT mid, pricing_idx, 1, terms.displayprice FROM pricing
    UNION ALL SELECT mid, pricing_idx, 1, x.displayprice FROM tax WHERE service_idx = 0
),
wrong_total AS (
    SELECT mid, pricing_idx
    FROM part
    GROUP BY ALL
    HAVING count(*) = count(*) FILTER (regexp_full_match(text, '-?[0-9]{1,9}(\.[0-9]{1,2})?'))
        AND sum(sign * try_cast(text AS DECIMAL(12, 2))) <> 0
),
served AS (
    FROM pricing WHERE len(g.optionalservices) > 0
),
faulty AS (
    SELECT *, 'bad_id' AS problem FROM pricing
    WHERE NOT regexp_full_match(coalesce(g.pricingid, ''), '[0-9]{3}[A-Z]{3}')
    UNION ALL SELECT *, 'no_service' FROM pricing ANTI JOIN served USING (mid, pricing_idx)
    UNION ALL SELECT *, 'subcode' FROM served WHERE terms.subcode IS DISTINCT FROM seat_type
    UNION ALL SELECT *, 'bad_price' FROM served WHERE price IS NULL OR price < 0
    UNION ALL SELECT *, 'total' FROM served SEMI JOIN wrong_total USING (mid, pricing_idx)
)
SELECT mid AS message_id, pricing_idx, problem, g.pricingid AS pricingId
FROM faulty
