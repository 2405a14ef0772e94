"""Structured Streaming jobs that incrementally update exports and tables.

Each job takes streaming DataFrames and a checkpoint location, and returns the running query. With ``interval``, it
triggers a micro-batch at that interval; otherwise it processes all available data and stops. When restarted from
the same checkpoint, it resumes where it left off, even if it was interrupted mid-batch.

Late data is never dropped, so results do not depend on batch boundaries or arrival order.
"""
