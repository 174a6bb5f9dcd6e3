"""Configuration for the recommendation job and the demand model."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class PolicySettings:
    """Candidate actions and the penalties applied to discounts and promotions.

    price_multipliers: candidate prices as multiples of the base price, in order of preference.
    max_discount_pct: the maximum allowed discount, as a fraction.
    promo_combo_cap: how many of the most frequent historical promotion combinations to use as candidates.
    lambda_discount, lambda_promo: the penalty per unit of discount and per promotion.
    sample_rows: score a seeded sample of this many contexts; None scores all of them.
    """

    price_multipliers: tuple[float, ...] = (1.0, 0.95, 0.90, 0.85)
    max_discount_pct: float = 0.30
    promo_combo_cap: int = 25
    lambda_discount: float = 0.0
    lambda_promo: float = 0.0
    sample_rows: int | None = None

    def __post_init__(self) -> None:
        if not self.price_multipliers or not isinstance(
            self.price_multipliers, Sequence
        ):
            raise ValueError("price_multipliers is empty or no list")
        if not all(map(_is_finite, self.price_multipliers)):
            raise ValueError("price_multipliers holds a missing or non-finite value")
        for name in (
            "max_discount_pct",
            "promo_combo_cap",
            "lambda_discount",
            "lambda_promo",
        ):
            if not _is_finite(getattr(self, name)):
                raise ValueError(f"{name} is missing or not finite")
        if self.sample_rows is not None and self.sample_rows < 0:
            raise ValueError("sample_rows is negative")
        object.__setattr__(
            self, "price_multipliers", tuple(map(float, self.price_multipliers))
        )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> "PolicySettings":
        """Build settings from a mapping, falling back to defaults for null or non-finite values.

        ``batch_size`` is accepted and ignored, since Spark sizes its own batches. Other unknown keys raise ValueError.
        """
        known_keys = {field.name for field in fields(cls)}
        unknown_keys = sorted(set(config) - known_keys - {"batch_size"})
        if unknown_keys:
            raise ValueError(f"unknown policy settings: {', '.join(unknown_keys)}")
        return cls(
            **{
                name: value
                for name, value in config.items()
                if name in known_keys and _is_set(value)
            }
        )

    @classmethod
    def from_file(cls, path: str) -> "PolicySettings":
        """Load settings from a JSON or YAML file. Raise an error if the file is missing or empty."""
        text = Path(path).read_text(encoding="utf-8")
        config = json.loads(text) if path.endswith(".json") else _parse_yaml(text)
        if not isinstance(config, Mapping):
            raise ValueError(f"{path} holds no policy settings")
        return cls.from_mapping(config)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the gradient-boosted trees.

    rate: the learning rate, i.e. the fraction of the residual error that each tree corrects.
    leaves: the approximate number of leaves per tree; trees grow level-wise to the next power of two.
    input_share: the fraction of features considered at each split.
    """

    trees: int = 2500
    rate: float = 0.03
    leaves: int = 63
    input_share: float = 0.8
    seed: int = 42

    def __post_init__(self) -> None:
        if self.trees < 1 or self.leaves < 2:
            raise ValueError("a model needs at least one tree of two leaves")
        if not (0 < self.rate <= 1 and 0 < self.input_share <= 1):
            raise ValueError("rate and input_share must be above 0 and at most 1")


def _is_finite(value: Any) -> bool:
    return isinstance(value, (int, float)) and math.isfinite(value)


def _is_set(value: Any) -> bool:
    return math.isfinite(value) if isinstance(value, float) else value is not None


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; install it or use a .json file"
        ) from error
    return yaml.safe_load(text)


# The standard penalties: 75 per unit of discount and 25 per promotion.
STANDARD_POLICY = PolicySettings(lambda_discount=75.0, lambda_promo=25.0)

# The standard policy on a sample of 200 contexts, for quick trial runs.
TRIAL_POLICY = replace(STANDARD_POLICY, sample_rows=200)

# Many trees with a low learning rate, for the production model.
FULL_MODEL = ModelSettings()

# Few trees with a high learning rate, for interactive work and the named queries.
QUICK_MODEL = ModelSettings(trees=20, rate=0.5)

# For tuning the learning rate. After 150 trees, a rate of 0.03 is 99% converged, so the comparison is fair.
TUNING_MODEL = ModelSettings(trees=150)
