"""Structured Streaming jobs. Their results do not depend on batch sizes, arrival order or restarts.

Each job stores its checkpoint and tables in one directory and resumes from it on restart. Without a trigger
``interval``, it processes the available data and stops; with one, such as ``"1 minute"``, it keeps running.
"""
