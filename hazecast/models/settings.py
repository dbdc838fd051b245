"""Ensemble hyperparameters for each pollutant, and parameter grid expansion."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from itertools import product
from typing import ClassVar

LABEL_COL = "actual"
FEATURES_COL = "_inputs"


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression trees with squared error loss."""

    n_trees: int = 200
    learning_rate: float = 0.1
    max_depth: int = 3
    subsample: float = 0.8
    max_bins: int = 128
    seed: int = 42

    family: ClassVar[str] = "boosted"

    def __post_init__(self) -> None:
        # Limit the size, because the histograms of an entire level are collected in one process.
        if not (
            1 <= self.max_depth <= 10
            and 2 <= self.max_bins <= 256
            and self.n_trees >= 1
        ):
            raise ValueError(
                "boosting needs at least one tree, 1 to 10 levels and 2 to 256 bins"
            )


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest of bootstrapped regression trees.

    Each split considers ``inputs_per_split`` features: a number, ``"sqrt"`` or ``"all"``. A row
    counts towards ``min_leaf_rows`` and ``min_split_rows`` once for each time it was sampled.
    """

    n_trees: int = 300
    max_depth: int = 15
    min_leaf_rows: int = 2
    min_split_rows: int = 5
    inputs_per_split: int | str = "sqrt"
    max_bins: int = 32
    seed: int = 42

    family: ClassVar[str] = "forest"

    def __post_init__(self) -> None:
        # Limit the size, because one task holds the histograms of an entire tree level.
        if not (1 <= self.max_depth <= 18 and 2 <= self.max_bins <= 256):
            raise ValueError("a forest has 1 to 18 levels and 2 to 256 bins")
        if self.n_trees < 1 or self.min_leaf_rows < 1:
            raise ValueError(
                "a forest needs at least one tree, and a leaf at least one row"
            )

    @property
    def stump(self) -> "Forest":
        """These settings with one tree of depth 1. Forests with equal stumps can share trees."""
        return replace(self, n_trees=1, max_depth=1)

    def n_candidates(self, n_features: int) -> int:
        """Return the number of candidate features per split, out of ``n_features``."""
        strategies = {"sqrt": math.ceil(math.sqrt(n_features)), "all": n_features}
        return min(
            int(strategies.get(self.inputs_per_split, self.inputs_per_split)),
            n_features,
        )


Settings = Boosting | Forest

# Default ensemble settings for each pollutant.
DEFAULT_SETTINGS: Mapping[str, Settings] = {
    "pm2_5": Boosting(),
    "pm10": Forest(),
    "no2": Boosting(),
    "o3": Boosting(),
    "co": Boosting(n_trees=100, learning_rate=0.05, max_depth=5),
}

_SETTINGS_BY_KIND = {"boosting": Boosting, "forest": Forest}


def expand_grid(
    param_grid: Mapping[str, Mapping[str, Sequence]], pollutant: str
) -> list[Settings]:
    """Return one candidate per combination in a grid like ``{"forest": {"max_depth": [7, 15]}}``.

    Unspecified settings use the pollutant's defaults if the family matches, else the family's.
    Candidates are sorted simplest first: boosted before forest, then by tree count, then by depth.
    """
    defaults = {
        base.family: base
        for base in (Boosting(), Forest(), DEFAULT_SETTINGS[pollutant])
    }
    if not param_grid or param_grid.keys() - defaults.keys():
        raise ValueError(
            f"a grid needs one or more of the families {', '.join(defaults)}"
        )
    candidates = []
    for family, family_grid in param_grid.items():
        allowed = [field.name for field in fields(defaults[family])]
        for name, values in family_grid.items():
            if name not in allowed:
                raise ValueError(
                    f"{family} has no setting {name!r}; it has {', '.join(allowed)}"
                )
            if not isinstance(values, list | tuple) or not values:
                raise ValueError(
                    f"{family}'s {name} needs a list of one or more values"
                )
        combinations = (
            dict(zip(family_grid, values)) for values in product(*family_grid.values())
        )
        candidates += [replace(defaults[family], **params) for params in combinations]
    return sorted(
        dict.fromkeys(candidates), key=lambda c: (c.family, c.n_trees, c.max_depth)
    )


def to_record(settings: Settings) -> dict:
    """Convert the settings to a plain dict that includes their ``kind``."""
    return {"kind": type(settings).__name__.lower(), **asdict(settings)}


def from_record(record: Mapping) -> Settings:
    """Build settings from a ``to_record`` dict, using defaults for missing fields."""
    params = dict(record)
    return _SETTINGS_BY_KIND[params.pop("kind")](**params)


def settings_to_json(settings: Settings) -> str:
    """Serialize the settings as a single line of JSON."""
    return json.dumps(to_record(settings))
