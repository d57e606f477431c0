"""Long-running Structured Streaming jobs.

These jobs never drop late data, so they do not use watermarks. Each aggregates a micro-batch with the
same operators used for batch tables and merges the result into persisted state, touching only the
state affected by that micro-batch.
"""
