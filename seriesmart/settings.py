"""Default settings. Operators accept them as parameters wherever an override may be needed."""

from datetime import date
from decimal import Decimal

DEFAULT_SOURCE = "STAT/API"
DEFAULT_FREQUENCY = "daily"
LOCAL_TIMEZONE = "America/Sao_Paulo"

# Fetch windows for a full daily run, a lightweight run and a backfill.
LOOKBACK_DAYS = 365
SHORT_LOOKBACK_DAYS = 30
HISTORY_START = date(2015, 1, 1)

# Ids of the mart's four source series.
EXCHANGE_RATE = 1
OVERNIGHT_RATE = 11
POLICY_RATE = 432
INFLATION_SERIES_ID = 433

# Catalog units, which identify the type of value in a series.
QUOTE_UNIT = "LCU per unit"
MONEY_UNIT = "LCU million"
DAILY_RATE_UNIT = "% per day"
MONTHLY_RATE_UNIT = "% per month"
YEARLY_RATE_UNIT = "% per year"

# Mart columns: one per series, the rolling sum of monthly inflation, and forward-filled variants.
SERIES_COLUMNS = {
    POLICY_RATE: "selic_meta_aa",
    OVERNIGHT_RATE: "selic_diaria_ad",
    EXCHANGE_RATE: "usd_brl_ptax",
    INFLATION_SERIES_ID: "ipca_mm",
}
YEARLY_INFLATION_COLUMN = "ipca_12m"
MEASURES = (*SERIES_COLUMNS.values(), YEARLY_INFLATION_COLUMN)
FORWARD_FILL_COLUMNS = {
    "selic_meta_aa": "selic_meta_ff",
    "selic_diaria_ad": "selic_diaria_ff",
    "usd_brl_ptax": "usd_brl_ptax_ff",
    "ipca_12m": "ipca_12m_ff",
}
ROLLING_WINDOW_ROWS = 12
FORWARD_FILL_ROWS = 7

# Minimum absolute percent change that counts as a spike.
SPIKE_THRESHOLD = Decimal("2.5")

# Row limit for previews of the latest records.
PREVIEW_ROWS = 20
