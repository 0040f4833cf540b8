"""Structured Streaming jobs.

Each job stores its checkpoints and output under one folder. Restarting a job with the same folder resumes it
without losing or duplicating polls.
"""
