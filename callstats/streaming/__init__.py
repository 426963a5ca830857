"""Continuous loads and incrementally kept reports (Structured Streaming + foreachBatch).

Every stream writes through an idempotent step: rows are appended only when
their key is not stored yet (checked against the touched day partitions),
and a micro-batch adds its rows' counts and sums to the kept figures. A
micro-batch replayed after a stop or a lost executor therefore neither
loses nor doubles rows, and the stream's progress lives in its checkpoint
under ``spark.checkpoint.dir``.
"""
