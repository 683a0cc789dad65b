"""Structured Streaming jobs that land and maintain rental data continuously.

Every job reads a file source as a stream and applies each micro-batch with
``foreachBatch`` to a lake dataset through an idempotent write: the batch is
compared with what is already stored (only the partitions it touches are
read), so replaying a batch after a restart adds nothing twice.  Progress is
checkpointed under the caller's checkpoint location.
"""
