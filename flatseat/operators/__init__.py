"""Generic DataFrame operators, independent of the seat offer domain."""
