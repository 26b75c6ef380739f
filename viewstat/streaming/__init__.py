"""Structured Streaming jobs over the viewing log.

Each job reads log rows as a file stream (parquet or JSON files dropped into
a folder), keeps its progress in a checkpoint folder so that a restart picks
up where it stopped, and writes through ``foreachBatch`` into a new folder per
batch and attempt.  Nothing is overwritten or deleted: a batch replayed after
a failure adds a second attempt, and readers keep one attempt per batch, so
no batch is lost or counted twice.
"""
