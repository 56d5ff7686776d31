"""Structured Streaming jobs.

Each job reads a table as a file stream and writes through ``foreachBatch`` into one
folder per micro-batch (``batch=<id>``).  A batch replayed after a failure overwrites
its own folder, and offsets and operator state live in the checkpoint, so a job can
be stopped and restarted any number of times without loss or duplicates.
"""
