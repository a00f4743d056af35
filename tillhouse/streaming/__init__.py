"""Structured Streaming jobs that update stored tables with exactly-once semantics, without dropping late data.

Late data is always accepted, so there are no watermarks. Where this would cause unbounded Spark state, the stored table
serves as the state instead: each micro-batch reads only the partitions it can affect and writes only the changed rows.
``period`` is the time granularity of a partition.
"""
