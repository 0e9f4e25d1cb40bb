"""Structured Streaming jobs.

Each job reads its table as a file stream, runs until everything available
has been processed (``trigger(availableNow=True)``) and keeps its progress in
a checkpoint, so running it again picks up only new files. Results go to
durable parquet tables, one folder per micro-batch (``epoch=N``), written
once: a replayed micro-batch finds its epoch committed and adds nothing.
"""
