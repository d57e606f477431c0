"""DataFrame transformations that work on both full tables and micro-batches."""
