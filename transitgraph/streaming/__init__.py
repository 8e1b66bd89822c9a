"""Structured Streaming jobs over a stream of raw stop events.

Each job processes all available input and returns its result table. Rerun it with the same output directory to process
new data incrementally. Late events are never dropped: state is stored in tables partitioned by service day rather than
bounded by a watermark, and each micro-batch reads only the partitions it affects.
"""
