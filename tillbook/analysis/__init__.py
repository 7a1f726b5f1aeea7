"""Retail chain analyses for DataFrames that follow the schemas in ``tillbook.schemas``.

IDs and codes are matched exactly, and input rows are not deduplicated. Per-store window
functions run only after daily aggregation, so each window partition is bounded by the number
of calendar days, regardless of how many input rows share a store ID.
"""
