"""Readers and writers: stored tables, topics, capture files, snapshots."""
