SELECT mid AS message_id, pricing_idx, g.pricingid AS pricingId,
    [x.price FOR x IN g.optionalservices] AS service_prices
FROM pricing
