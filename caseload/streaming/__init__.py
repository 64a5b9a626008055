"""Continuous ingestion with Structured Streaming.

These streams do not use event-time watermarks: requests can be published or updated weeks late,
and late-arriving rows must still be applied.
"""
