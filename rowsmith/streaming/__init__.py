"""Structured Streaming jobs over arriving files and message topics.

Every job takes a streaming DataFrame (from ``sources``) and output folders, keeps
its progress in a checkpoint folder, and is safe to restart: file sinks are
exactly-once, and ``foreachBatch`` writes overwrite a folder named by the batch
id, so a re-run batch replaces its own output instead of adding to it.
"""
