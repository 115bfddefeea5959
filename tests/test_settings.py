import pytest

from acuity.settings import (
    FeatureSettings,
    GateSettings,
    LabelingSettings,
    LinearSettings,
    NetworkSettings,
    Settings,
    SplitSettings,
)


@pytest.mark.parametrize(
    ("group", "values"),
    [
        (LabelingSettings, {"threshold": 0.5}),
        (LabelingSettings, {"threshold": 1.01}),
        (LabelingSettings, {"threshold": float("nan")}),
        (LabelingSettings, {"max_length": 0}),
        (LabelingSettings, {"batch_size": -1}),
        (SplitSettings, {"train": 0.8}),
        (SplitSettings, {"train": 0.85, "test": 0}),
        (FeatureSettings, {"ngram_range": (2, 1)}),
        (FeatureSettings, {"max_df": 1.5}),
        (FeatureSettings, {"max_features": 10**9}),
        (LinearSettings, {"c": 0}),
        (NetworkSettings, {"hidden_units": ()}),
        (NetworkSettings, {"holdout_share": 1}),
        (GateSettings, {"min_macro_f1": None}),
        (GateSettings, {"min_urgent_recall": 1.2}),
    ],
)
def test_rejects_out_of_range_values(group, values):
    with pytest.raises(ValueError):
        group(**values)


def test_disabled_gate_does_not_require_thresholds():
    assert not GateSettings(
        enabled=False, min_macro_f1=None, min_urgent_recall=None
    ).enabled


def test_from_toml_overrides_only_specified_keys():
    settings = Settings.from_toml(
        "[features]\nngram_range = [1, 3]\n[gate]\nmin_macro_f1 = 0.8"
    )
    assert settings == Settings(
        features=FeatureSettings(ngram_range=(1, 3)),
        gate=GateSettings(min_macro_f1=0.8),
    )


@pytest.mark.parametrize(
    "document", ["[gates]\nenabled = false", "[gate]\nenable = false", "gate = 1"]
)
def test_from_toml_rejects_unknown_keys(document):
    with pytest.raises(ValueError, match="unknown"):
        Settings.from_toml(document)
