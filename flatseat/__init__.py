"""PySpark jobs that turn nested seat-offer messages into flat analytical tables."""
