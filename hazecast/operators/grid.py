"""Time series feature configuration and column naming."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Rolling mean, sample standard deviation, maximum and minimum, in model input order.
WINDOW_STATISTICS = ("rolling", "std", "max", "min")


@dataclass(frozen=True)
class FeatureGrid:
    """The sizes for each feature family, measured in rows rather than elapsed time.

    By default, differences, rolling statistics and exponentially weighted means (EWMs) include the
    current row. A ``causal`` grid takes them from the previous row to prevent label leakage.
    """

    lags: tuple[int, ...] = ()
    windows: tuple[int, ...] = ()
    diffs: tuple[int, ...] = ()
    spans: tuple[int, ...] = ()
    causal: bool = False

    def __post_init__(self) -> None:
        if any(size < 1 for size in self.lags + self.diffs):
            raise ValueError("lags and differences must reach back at least one row")
        if any(size < 2 for size in self.windows + self.spans):
            raise ValueError("windows and spans must cover at least two rows")

    @classmethod
    def from_record(cls, record: Mapping) -> "FeatureGrid":
        """Create a grid from a parsed JSON record."""
        sizes = {
            family: tuple(record[family])
            for family in ("lags", "windows", "diffs", "spans")
        }
        return cls(**sizes, causal=record["causal"])

    @property
    def suffixes(self) -> list[str]:
        """The feature names without the pollutant prefix, in model input order."""
        families = [
            ("lag", self.lags),
            *((statistic, self.windows) for statistic in WINDOW_STATISTICS),
            ("diff", self.diffs),
            ("ewm", self.spans),
        ]
        return [f"{family}{size}" for family, sizes in families for size in sizes]

    def names(self, *value_cols: str) -> list[str]:
        """Return the feature column names for ``value_cols``, such as ``pm10_lag1``."""
        return [
            f"{column}_{suffix}" for column in value_cols for suffix in self.suffixes
        ]

    @property
    def delay(self) -> int:
        """The lag of the latest value available to features: 1 if causal, otherwise 0."""
        return int(self.causal)

    @property
    def warmup(self) -> int:
        """The number of leading rows in a series that have incomplete features."""
        stddev_warmup = 1 if self.windows else 0
        return max((*self.lags, max((*self.diffs, stddev_warmup)) + self.delay))

    @property
    def distances(self) -> list[int]:
        """The row offsets from the latest available value used by lags, differences and windows."""
        lags = (size - self.delay for size in self.lags)
        return sorted({*lags, *self.diffs, *range(max(self.windows, default=1))})


def ewm_decay_factor(span: int) -> float:
    """Return the per-row weight decay factor for an EWM with the given ``span``."""
    return 1 - 2 / (span + 1)


# Features used to train the models.
TRAINING_GRID = FeatureGrid(
    lags=(1, 2, 3, 7, 14, 21, 28),
    windows=(3, 7, 14, 21, 28),
    diffs=(1, 7, 14, 28),
    spans=(7, 14, 28),
)

# Subset computed at forecast time; the remaining model inputs are set to 0.
SERVING_GRID = FeatureGrid(
    lags=(1, 7, 14, 28),
    windows=(3, 7, 14, 28),
    diffs=(1, 7, 14, 28),
    spans=(7, 14, 28),
)

CAUSAL_GRID = replace(TRAINING_GRID, causal=True)
