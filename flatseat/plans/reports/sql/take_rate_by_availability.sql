-- messages: first_archived
SELECT cabin_zone, 5 * seats_available // seat_count AS band, count(*) AS options,
    count(*) FILTER (o.chosen) AS chosen, avg(o.chosen::INT) AS take_rate,
    coalesce(sum(paid) FILTER (o.chosen), 0)::DECIMAL(22, 2) AS revenue
FROM choice_option AS o
GROUP BY ALL
