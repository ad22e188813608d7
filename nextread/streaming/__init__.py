"""Structured Streaming jobs.

Each job is a ``StreamingJob``: a stream writer and the output table it maintains. Start the writer
on any source with any trigger, or use the ``stream_*`` functions to process all available files.
"""
