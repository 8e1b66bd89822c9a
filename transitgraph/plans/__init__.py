"""Batch jobs. Each takes a session and a source, which is a folder of input tables or an open ``Railway``.

Jobs that write take an ``output`` folder, which defaults to a new folder under ``spark.checkpoint.dir``.
"""
