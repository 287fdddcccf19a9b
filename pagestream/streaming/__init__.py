"""Structured Streaming jobs: cleaning, loading, running tables, hourly windows.

Every job takes a streaming DataFrame (Kafka or landed files, see
``sources.topics``), an output root and a checkpoint folder.  Restarting a
job with the same checkpoint resumes after the last committed micro-batch.
"""
