SELECT mid AS message_id, pricing_idx, service_idx, [x.displayprice FOR x IN v.taxes] AS taxes
FROM service
