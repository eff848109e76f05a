"""Structured Streaming jobs over the request log and the crawl drops.

Every job reads files as they land, keeps its progress and state in a
checkpoint folder and writes through sinks that are safe to replay, so a job
stopped at any point and restarted from the same checkpoint ends with the same
result as one uninterrupted run.
"""
