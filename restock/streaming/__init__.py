"""Structured Streaming jobs over the message inbox.

Each job reads inbox messages as a file stream, handles every micro-batch in
``foreachBatch`` and keeps its state as Parquet snapshots named by batch id in
a shared folder.  Spark's checkpoint records which files each batch read; a
batch re-run after a failure writes an identical snapshot again, so a restart
neither skips nor repeats the effect of a message.
"""
