SELECT mid AS message_id, p.id AS passengerId, p.ptcs AS ptcs
FROM passenger
