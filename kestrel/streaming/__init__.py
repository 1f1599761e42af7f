"""Structured Streaming versions of the ingest, counting, selection and scoring jobs.

``lines`` holds the stream sources and exactly-once ``foreachBatch`` sinks;
``jobs`` the restartable streams and the jobs that drain a folder with them.
"""
