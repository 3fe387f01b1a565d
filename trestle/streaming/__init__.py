"""Structured Streaming forms of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch's output to a folder named by the batch id with overwrite, so
a batch replayed after a failure replaces its own output instead of adding
to it.  Lines and documents may arrive for records of any age, so no
watermark is used: dropping "late" data would lose valid rows.
"""
