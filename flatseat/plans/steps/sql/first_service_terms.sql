SELECT mid AS message_id, * EXCLUDE (mid, resp_pricing_pricingId, optionalServices_taxes)
FROM service_columns
