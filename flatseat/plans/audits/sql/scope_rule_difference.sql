SELECT attribute_key, count(*) AS candidates, count(*) FILTER (loosely) AS loose_matches,
    count(*) FILTER (strictly) AS strict_matches,
    count(DISTINCT c.mid) FILTER (loosely AND NOT strictly) AS messages_affected
FROM candidate AS c
JOIN passenger_code AS k ON c.mid = k.mid AND c.passengerId IS NOT DISTINCT FROM k.passengerId
GROUP BY attribute_key
