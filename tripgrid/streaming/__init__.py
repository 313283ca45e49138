"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job restarted on
the same checkpoint neither loses nor repeats input.  Sinks are exactly-once file
sinks, or ``foreachBatch`` writers that are idempotent per batch id.  Jobs start a
query and return it; ``run_to_end`` drives a query over all input present now.
"""

__all__ = []
