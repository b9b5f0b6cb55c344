"""Structured Streaming jobs over the exported tables read as streams.

Sources are the Parquet exports read with their declared schema; sinks are
``foreachBatch`` writers into versioned tables that record the last committed
micro-batch id, so a replayed micro-batch after a restart is skipped and the
checkpoint plus the sink together give exactly-once results.
"""
