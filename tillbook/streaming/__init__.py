"""Structured Streaming queries over the daily report feed and incoming CSV files.

Each ``start_*`` function writes its checkpoint and output to one directory and resumes from there
on restart. The matching ``read_*`` function returns the current result. Late data is never dropped,
so there are no watermarks, and results do not depend on arrival order or batch boundaries.
"""
