SELECT DISTINCT seat_type
FROM typed_mark
