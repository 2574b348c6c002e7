"""DataFrame transformations used to build the jobs.

A deduplicated series has one row per date, so its size is bounded by its date range.
No task in these transformations sorts or collects a group larger than one series or one
range partition.
"""
