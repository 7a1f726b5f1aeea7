"""Models that forecast the horizon from the prepared history.

Rows with a null store or date are ignored. Planned closures are forecast as 0, an unknown open
status is treated as open, and ``customers`` is never a feature because it is not known in advance.
"""

HORIZON_DAYS = 42
