SELECT mid AS message_id, passengerId, ptcs AS code
FROM passenger_code
