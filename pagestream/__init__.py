"""pagestream: a Spark-native pipeline for streams of wiki page-creation events.

The package cleans raw JSON events, keeps an append-only event log with six
keyed and counter tables derived from it, computes hourly rollups (pages per
domain, pages created by bots, most active performers) and answers lookups by
page, performer, domain and date range.  Every step is a DataFrame
transformation that runs distributed, over batch tables or Structured
Streaming micro-batches.

Layout:
    functions/  column expressions (JSON, time, SSE text)
    sources/    readers and writers for topics, captures, the log and tables
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs that read tables from a folder and compose operators
    streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
