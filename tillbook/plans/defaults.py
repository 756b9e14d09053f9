"""Default job settings.

Jobs never read the system clock, so their results are reproducible. The CLI overrides the dates
below with the current time and the previous month.
"""

from datetime import UTC, date, datetime, timedelta

RUN_AT = datetime(2025, 2, 4, 18, tzinfo=UTC)
RUN_TIMES = tuple(RUN_AT + timedelta(hours=hours) for hours in (-48, -24, 0, 1))
FIRST_RUN_DATE = date(2024, 12, 16)

# The reporting period of the payout jobs. Both bounds are inclusive.
PERIOD_START = date(2025, 1, 1)
PERIOD_END = date(2025, 1, 31)

# The web shop's customer number in the ERP's ledger, and the currency of the ERP's costs.
WEB_SHOP_ACCOUNT = 120
HOME_CURRENCY = "USD"
