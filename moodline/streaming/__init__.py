"""Structured Streaming jobs.

Each ``start_*`` function writes its checkpoint and output to one directory and returns the running
query. When restarted with the same directory, a job resumes without losing or duplicating rows.
"""
