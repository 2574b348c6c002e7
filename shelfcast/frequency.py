"""Per-frequency forecast settings: feature collection, period length, horizon, lags and model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

# Number of training history periods included before the forecast in a response.
HISTORY_PERIODS = 30

# The last 1 / HOLDOUT_DIVISOR of a series' rows, rounded down, is held out from training.
HOLDOUT_DIVISOR = 10


@dataclass(frozen=True)
class Frequency:
    """Request routing settings. Weekly periods run Monday to Sunday and are labeled by end date."""

    code: str
    collection: str
    days: int
    horizon: int
    sales_lags: tuple[int, ...]
    model_name: str

    @property
    def table(self) -> str:
        """Name of the table that holds the feature collection."""
        return f"{self.collection}_features"

    @property
    def longest_lag(self) -> int:
        """Number of sales history periods required for a prediction."""
        return max(self.sales_lags)

    @property
    def history_periods(self) -> int:
        """Number of history periods in a forecast window, covering the response and model lags."""
        return max(HISTORY_PERIODS, self.longest_lag)

    def with_lags(self, sales_lags: Sequence[int]) -> "Frequency":
        """Return a copy with model-specific sales lags."""
        return replace(self, sales_lags=tuple(sales_lags))


DAILY = Frequency(
    code="D",
    collection="daily",
    days=1,
    horizon=30,
    sales_lags=(1, 2, 3, 4, 5, 6, 7, 14, 28),
    model_name="daily",
)
WEEKLY = Frequency(
    code="W",
    collection="weekly",
    days=7,
    horizon=7,
    sales_lags=(1, 2, 3, 4),
    model_name="weekly",
)
FREQUENCIES = (DAILY, WEEKLY)

# Series with no site and a user-supplied training split have their own models and horizons.
PRESPLIT_FREQUENCIES = (
    replace(DAILY, model_name="presplit_daily"),
    replace(WEEKLY, model_name="presplit_weekly", horizon=4),
)
