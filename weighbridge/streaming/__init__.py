"""Structured Streaming versions of the jobs.

Each function takes a streaming DataFrame from any source and a working directory, and returns a
``StreamJob``. The directory holds the checkpoint and the tables, so a job rebuilt on the same
directory resumes where it stopped. No watermark is set, so late data is never dropped.
"""
