"""Models fitted on the flattened data. Only coefficients, never rows, are collected to the driver."""

from datetime import date

# By default, models train on messages received before this date and score the rest.
SCORING_START = date(2025, 3, 22)

# Floating-point summation order varies between runs, so scores are rounded for reproducibility.
SCORE_DIGITS = 6
