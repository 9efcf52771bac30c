"""Fixed names and model settings shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 30 model features in model order: Time, V1..V28, Amount.
FEATURES: tuple[str, ...] = ("Time", *(f"V{i}" for i in range(1, 29)), "Amount")
LABEL = "Class"
WEIGHT = "weight"

# The header a landed CSV object is expected to start with.
EXPECTED_HEADER: tuple[str, ...] = (*FEATURES, LABEL)

SEED = 42
TEST_FRACTION = 0.2
# The keyed split puts a row in the test part when its bucket is at least this.
KEYED_SPLIT_BUCKETS = 10000
KEYED_SPLIT_TEST_FROM = 8000

# Storage layout under a landing root.
RAW_PREFIX = "raw/"


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of the training job."""

    num_trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    impurity: str = "gini"
    feature_subset_strategy: str = "auto"
    bootstrap: bool = True
    subsampling_rate: float = 1.0
    min_instances_per_node: int = 1
    seed: int = SEED


@dataclass(frozen=True)
class TrainingConfig:
    """Everything a training run needs besides its input."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    weight: str = WEIGHT
    test_fraction: float = TEST_FRACTION
    seed: int = SEED
    forest: ForestParams = field(default_factory=ForestParams)

