"""Structured Streaming versions of the continuously updated reports.

Every job reads an append-only folder of Parquet files as a stream, keeps its
progress in a checkpoint folder (so a stopped job resumes with no row lost or
counted twice). Reports whose rows change later are written through
:mod:`quarry.streaming.sinks`, which keeps the newest row of every key.
"""
