"""Default job arguments. Each can be overridden per call or on the command line."""

from datetime import date

# Jobs never read the system clock, so runs are reproducible. The CLI passes today's date.
RUN_DATE = date(2026, 3, 24)

# The first day on which every hall is expected to have results.
COLLECTION_START = date(2025, 8, 1)

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2026, 3, 1)

# Reports cover the machine models whose name contains this substring.
MODEL_FAMILY = "ポポラン"

# The days of the month on which halls hold their events.
EVENT_DAYS = (9, 19, 29)

# A payout rate at or above this threshold counts as a hit.
HIT_RATE = 1.05

# Minimum daily spins needed to infer a machine's setting reliably.
MIN_SPINS = 5000

# Upper bounds on a machine's spins per day and on the medals paid per bonus.
MAX_SPINS = 20_000
MAX_BONUS_MEDALS = 480

# Observed bonus counts are compared with the expected counts for this setting.
BENCHMARK_SETTING = 5

# Base URL of the site that result pages are saved from.
RESULT_SITE = "https://halldata.example"
