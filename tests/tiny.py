"""Synthetic data for three stores over a few days, small enough to verify results by hand."""

from datetime import date


def jan(day: int) -> date:
    """Return the given date in January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


HISTORY = [
    ("store_1", jan(1), 0, 0, 0, 0, "a", 1),
    ("store_1", jan(2), 100, 10, 1, 1, "0", 1),
    ("store_1", jan(3), 120, 12, 1, 1, "0", 0),
    ("store_1", jan(4), 80, 9, 1, 0, "0", 0),
    ("store_1", jan(5), 90, 8, 1, 0, "0", 0),
    ("store_1", jan(6), 110, 11, 1, 0, "0", 0),
    ("store_1", jan(7), 0, 0, 0, 0, "0", 0),
    ("store_1", jan(8), 1000, 70, 1, 1, "0", 0),
    ("store_2", jan(1), 50, 5, 1, 0, "a", 1),
    ("store_2", jan(2), 60, 6, 1, 1, "0", 1),
    ("store_2", jan(2), 60, 6, 1, 1, "0", 1),
    ("store_2", jan(5), 30, 0, 0, 0, None, 0),
    ("store_10", jan(1), None, 0, 0, 0, "a", 1),
    ("store_10", jan(3), 40, 4, 1, 1, "0", 0),
    ("store_10", jan(3), 45, 4, 1, 1, "0", 0),
]

HORIZON = [
    ("store_1", jan(9), None, 1, 0, "0", 0),
    ("store_1", jan(10), None, None, 1, "0", 0),
    ("store_2", jan(9), None, None, 0, "0", 0),
    ("store_2", jan(10), None, 0, 1, "0", 0),
    ("store_3", jan(9), None, 1, 0, "0", 1),
]

STORES = [
    ("store_1", "a", "a", 100.0),
    ("store_2", "b", "c", None),
    ("store_4", "a", "c", 305.0),
]

TABLES = {"store_days": HISTORY, "future_days": HORIZON, "store_meta": STORES}
