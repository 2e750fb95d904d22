"""Structured Streaming versions of the jobs, reading tables that grow as files are added.

Records can arrive weeks late and must still be counted, so no query sets a watermark. Results don't depend
on micro-batch boundaries, arrival order or restarts.
"""
