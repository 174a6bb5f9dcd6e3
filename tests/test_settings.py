"""Tests for loading and validating settings."""

from pathlib import Path

import pytest

from aislecast import STANDARD_POLICY, ModelSettings, PolicySettings
from tests.generated import NAN


def test_bundled_config_matches_standard_policy():
    pytest.importorskip("yaml")
    assert (
        PolicySettings.from_file(
            str(Path(__file__).parents[1] / "configs" / "policy.yaml")
        )
        == STANDARD_POLICY
    )


def test_null_and_non_finite_values_fall_back_to_defaults():
    values = {
        "price_multipliers": None,
        "max_discount_pct": NAN,
        "lambda_promo": 3,
        "batch_size": 10,
    }
    assert PolicySettings.from_mapping(values) == PolicySettings(lambda_promo=3)


@pytest.mark.parametrize(
    "values",
    [
        {"price_multipliers": []},
        {"price_multipliers": 0.9},
        {"price_multipliers": [1.0, None]},
        {"price_multipliers": [NAN]},
        {"lambda_promo": "high"},
        {"sample_rows": -1},
        {"lambda_discont": 75},
    ],
)
def test_invalid_policy_settings_are_rejected(values):
    with pytest.raises(ValueError, match=next(iter(values))):
        PolicySettings.from_mapping(values)


def test_missing_or_empty_policy_file_is_rejected(tmp_path):
    path = tmp_path / "policy.json"
    with pytest.raises(FileNotFoundError):
        PolicySettings.from_file(str(path))
    path.write_text("null")
    with pytest.raises(ValueError, match="no policy settings"):
        PolicySettings.from_file(str(path))


@pytest.mark.parametrize(
    "values", [{"trees": 0}, {"leaves": 1}, {"rate": 0.0}, {"input_share": 1.5}]
)
def test_invalid_model_settings_are_rejected(values):
    with pytest.raises(ValueError):
        ModelSettings(**values)
