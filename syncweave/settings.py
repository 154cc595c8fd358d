"""Default run parameters of both sync flows.

Every operator takes these as arguments instead of reading the clock or the
environment; the defaults below are what a scheduled run uses.
"""

from __future__ import annotations

from datetime import datetime, timezone

# Reference instant of a run: the end of the activity covered by the tables.
DEFAULT_AS_OF = datetime(2026, 4, 15, 0, 0, 0, tzinfo=timezone.utc)
# Rows changed this many minutes before as_of, or later, are eligible.
LOOKBACK_MINUTES = 10
# Oldest eligible rows taken by one outbox run.
MAX_ROWS_PER_RUN = 5000
# Payloads per batch request.
BATCH_SIZE = 100
# Failed cycles after which an outbox row is exhausted.
MAX_RETRIES = 5
# Calls per minute and run that the destination allows.
CALLS_PER_MINUTE = 100
# Attempts per request, and the clamp of the exponential backoff in seconds.
MAX_ATTEMPTS = 4
BACKOFF_MIN_S = 2.0
BACKOFF_MAX_S = 60.0
# Wait after a rate limit when the response gives no usable Retry-After.
DEFAULT_RETRY_AFTER_S = 10.0
# Longest error text stored in the outbox or the state table.
ERROR_TEXT_LIMIT = 1024
# Length of a normalised error key in triage summaries.
ERROR_KEY_LENGTH = 120
# Minutes after which an in-progress claim counts as stuck.
STALE_CLAIM_MINUTES = 60
# Deal property that records a completed install, and the value written to it.
INSTALL_PROPERTY = "install_status"
INSTALL_COMPLETED = "Install Completed"
# Deal property holding the invoice id, used to find a deal for an invoice.
INVOICE_KEY_PROPERTY = "job_ref"
# Message given to a row whose response names no message.
UNKNOWN_ERROR_MESSAGE = "unknown CRM error"
# Message of a delivery that found no destination record.
NOT_FOUND_MESSAGE = "not found"
# Alternate key property of each object type in the records table.
RECORD_KEY_PROPERTIES = {"contacts": "email", "companies": "domain", "deals": "job_ref"}
# Deal properties that transition updates write as well, so the outbox alone doesn't decide their value.
SHARED_DEAL_PROPERTIES = ("dealstage", INSTALL_PROPERTY, "audit_note")
# The UTC day whose deliveries a rollback undoes by default.
ROLLBACK_DAY = datetime(2026, 4, 12, tzinfo=timezone.utc)
# Later than any change.
END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)
# Quotas, in calls per minute, that a delivery rehearsal compares.
REHEARSED_QUOTAS = (10, 100)
