"""Structured Streaming versions of cleansing, rollup, monitoring and landing.

Every stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Sinks are either Spark's file sink (exactly
once through its metadata log) or ``foreachBatch`` writers that replace a
folder named by the micro-batch id, so a batch replayed after a failure
rewrites the same rows instead of adding them twice.
"""
