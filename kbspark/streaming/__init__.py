"""Incremental jobs as Structured Streaming queries.

Each job reads a folder of newly arriving files as a stream, and ``foreachBatch`` applies the
batch job to the new rows of each trigger. The stream's checkpoint records which files were
taken; the epoch id names the run, and every sink write is keyed by that run, so replaying an
epoch after a failure rewrites the same run instead of adding a copy. ``availableNow`` processes
what has arrived, then stops, which suits a daily schedule.
"""
