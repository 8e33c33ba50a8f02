WITH owner (list_name, texts) AS (
    SELECT 'account_codes', account_codes FROM msg
    UNION ALL SELECT 'ptcs', p.ptcs FROM passenger
    UNION ALL SELECT 'pricing_references', [substr(x.pricingid, 4, 3) FOR x IN t.pricingreferences]
        FROM seat
    UNION ALL SELECT 'services', [x.price FOR x IN g.optionalservices] FROM pricing
),
element AS (
    SELECT list_name, generate_subscripts(texts, 1) AS place,
        unnest(texts) AS text, texts[1] AS kept
    FROM owner
)
SELECT list_name, count(*) FILTER (place = 1) AS lists, count(*) FILTER (place = 2) AS long_lists,
    count(*) FILTER (place > 1) AS dropped,
    count(*) FILTER (text IS DISTINCT FROM kept) AS differing
FROM (SELECT unnest(['account_codes', 'ptcs', 'pricing_references', 'services']) AS list_name)
LEFT JOIN element USING (list_name)
GROUP BY list_name
