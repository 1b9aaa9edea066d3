"""Structured Streaming jobs over the reading feed and arriving observations.

Each job records its progress in a checkpoint folder and writes through a sink
that tolerates replays: the file sink's commit log, or ``foreachBatch`` writes that
are idempotent by construction (key-checked appends, partition overwrites of
recomputed or max-merged rows). A job stopped at any point resumes from its last
committed batch without losing or doubling rows.
"""
