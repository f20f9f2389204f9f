"""Structured Streaming jobs over incoming result files and the feed of republished results.

Results can arrive arbitrarily late and must still be counted, so no job uses a watermark to drop
rows. Per-candidate and per-update state is therefore kept in Parquet tables rather than in an
unbounded state store. Each table versions its writes by batch ID, so reprocessing a batch is
idempotent.
"""
