SELECT mid AS message_id, pricing_idx, service_idx, tax_idx, seat_type, displayCurrency,
    x.code AS code, x.country AS country, x.displayprice AS displayPrice,
    x.price AS price, x.saleprice AS salePrice, tax_amount
FROM tax JOIN header USING (mid)
