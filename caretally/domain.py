"""Domain constants shared by models, checks and reports."""

from datetime import date, datetime, timezone

# Accepted values of the coded columns after staging. Checks flag other values; models keep them.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
NO_SHOW = "NO-SHOW"
STATUSES = (COMPLETED, CANCELLED, NO_SHOW)
VISIT_TYPES = ("FOLLOW-UP", "NEW PATIENT", "PROCEDURE", "TELEHEALTH")
WORKER_TYPES = ("EMPLOYEE", "CONTINGENT WORKER")
PAYER_CLASSES = ("COMMERCIAL", "PUBLIC SENIOR", "PUBLIC ASSISTANCE", "SELF-PAY")
UNKNOWN = "UNKNOWN"

# Efficiency categories. A cost per wRVU below the peer median is above-average efficiency.
ABOVE_AVERAGE = "Above Average"
BELOW_AVERAGE = "Below Average"
AT_AVERAGE = "At Average"
EFFICIENCY_CATEGORIES = (ABOVE_AVERAGE, BELOW_AVERAGE, AT_AVERAGE)

QUARTILES = (1, 2, 3, 4)

# Default reporting date and load timestamp. Jobs never read the clock, so runs are reproducible.
AS_OF = date(2024, 12, 31)
LOADED_AT = datetime(2025, 1, 1, 2, tzinfo=timezone.utc)

# Default reporting date after the nightly loads have been applied.
LOADS_AS_OF = date(2025, 3, 1)
