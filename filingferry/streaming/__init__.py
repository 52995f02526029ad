"""Streaming jobs that incrementally update stored tables from the index and the logs.

Late-arriving rows are never dropped, and a job's output is independent of row order, micro-batch
boundaries and restarts.
"""
