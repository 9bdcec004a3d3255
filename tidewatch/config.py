"""Run parameters and the fixed business values of the monitoring domain."""

from __future__ import annotations

import datetime as dt

# Monitoring date of the nightly run; transactions cover the 18 months before it.
AS_OF = dt.date(2026, 6, 30)

# Raw feed values that mean "no value" (exact match: case and spaces count).
NULL_TOKENS = ("", "N/A", "NULL")

# Country aliases folded to one code before any other standardization.
UK_ALIASES = ("UK", "ENGLAND", "BRITAIN", "UNITED KINGDOM")
US_ALIASES = ("US", "USA", "U.S.A.", "UNITED STATES")

# Leftover spellings that must not survive country standardization (lower case).
COUNTRY_LEFTOVER_PATTERNS = ("united states", "u.s.a", "britain", "england", "united kingdom")

# Allowed values of the categorical feed columns.
CHANNELS = ("ACH", "CARD", "CASH", "WIRE")
DIRECTIONS = ("credit", "debit")
ACCOUNT_TYPES = ("checking", "savings")

# Region of each standardized country spelling (exact, case-sensitive match).
REGIONS = {
    "North America": ("United States", "US", "Canada", "Mexico"),
    "South America": ("Brazil", "Venezuela"),
    "Europe": ("United Kingdom", "UK", "France", "Germany", "Netherlands", "Russia"),
    "Middle East": ("Iran", "Syria", "Yemen", "UAE", "Uae"),
    "Asia": ("India", "Pakistan", "Afghanistan", "Myanmar", "Japan", "Singapore", "North Korea"),
    "Africa": ("Nigeria",),
    "Oceania": ("Australia",),
}
UNMAPPED_REGION = "Unmapped"

# Severity weight of each detector type; any other type weighs OTHER_SEVERITY.
RULE_SEVERITY = {
    "structuring": 40,
    "rapid_movement": 35,
    "high_risk_country": 20,
    "ctr_threshold": 15,
}
OTHER_SEVERITY = 10

# Parameters each detector type reads from its rule's JSON thresholds.
RULE_PARAM_KEYS = {
    "structuring": ("min_amt", "max_amt", "window_hrs", "min_count"),
    "rapid_movement": ("window_days", "min_pct_outbound", "min_amt"),
    "high_risk_country": ("min_amt",),
    "ctr_threshold": ("min_amt",),
}

# Inherent customer risk: rating points (case-sensitive), PEP, home country,
# cash-intensive occupation keywords and recently opened accounts.
RATING_POINTS = {"High": 30, "Medium": 15}
PEP_POINTS = 25
HIGH_RISK_HOME_POINTS = 20
CASH_OCCUPATION_KEYWORDS = ("restaurant", "cash", "retail")
CASH_OCCUPATION_POINTS = 15
NEW_ACCOUNT_POINTS = 10
NEW_ACCOUNT_DAYS = 90

# Alert scoring: score = min(100, severity + 0.2 * base risk + 2 * 7-day count).
BASE_RISK_WEIGHT = "0.2"
VELOCITY_WEIGHT = 2
MAX_RISK_SCORE = 100

# Deterministic disposition draws for alerts without a case decision.
DISPOSITION_SEED = 42
SAR_CUTOFF = 0.05
TRUE_POSITIVE_CUTOFF = 0.12
# Delay bands: (cumulative probability, first day, last day).
DISPOSITION_DELAY_BANDS = ((0.90, 1, 30), (0.97, 31, 60), (1.00, 61, 90))

SLA_DAYS = 30
CALENDAR_MONTHS_BACK = 18
CALENDAR_DAYS_FORWARD = 95
VELOCITY_WINDOW_DAYS = 7
