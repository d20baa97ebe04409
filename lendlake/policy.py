"""Lending rules that jobs use as default arguments."""

from datetime import date
from decimal import Decimal

# Snapshot date of the base tables. No job reads the wall clock, so runs are reproducible;
# pass `as_of` to report on another date.
AS_OF = date(2024, 11, 15)

# Loan period in days, fine per overdue day, and lookback window in months for active members.
LOAN_DAYS = 30
DAILY_FINE = Decimal("0.50")
ACTIVE_MONTHS = 7

# Values of `books.status`.
AVAILABLE = "yes"
ON_LOAN = "no"

# Values of `return_status.book_quality`.
GOOD = "Good"
DAMAGED = "Damaged"
