"""syncweave: Spark jobs that keep destination (CRM) records in step with warehouse tables.

Two flows are covered:

* the outbox flow: select pending change rows, claim them, map their JSON property
  bags to destination fields, batch and deliver them, match responses back to rows
  and merge every outcome into the outbox; exhausted rows move to a dead-letter table;
* the transition flow: compare an invoice snapshot with the last tracked status,
  turn the listed status changes into deal updates that are safe to repeat, and
  advance the tracked state only on success.

Operators are plain ``DataFrame -> DataFrame`` functions in :mod:`syncweave.operators`;
runnable jobs over a folder of tables live in :mod:`syncweave.plans`, and the
Structured Streaming variants in :mod:`syncweave.streaming`.
"""

__all__ = ["operators", "plans", "sources", "functions", "streaming"]
