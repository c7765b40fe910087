"""Structured Streaming jobs: continuous ingest, the live plateau report and
spike alerts. Each uses ``foreachBatch`` with writes keyed by the micro-batch
id, so a batch replayed after a failure is recognised and not written twice."""
