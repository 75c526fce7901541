"""Parameters of the propensity job.

Everything that the job would otherwise hard-code (excluded statuses, the
list delimiter, split fractions, seeds, model settings) lives here, so the same
code runs on any purchase log with the same shape.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Config:
    # Order-item status values that mean "cancelled"; compared exactly.
    excluded_statuses: tuple[str, ...] = ("Cancelled",)
    # Token written for a missing text value.
    missing_token: str = "NA"
    # Delimiter of the exported list columns.
    delimiter: str = ";"
    # Customers need at least this many kept items to get a training row.
    min_purchases: int = 2
    # Split: share held out, then share of the holdout that becomes test.
    holdout_fraction: float = 0.2
    test_fraction_of_holdout: float = 0.5
    split_seed: int = 42
    # Salt of the order used by ordered target statistics; must differ from the
    # split's so that the encoding order is independent of the split cut.
    encoding_salt: str = "te42"
    # Smoothing weight of the prior in target statistics.
    encoding_prior_weight: float = 1.0
    # Categorical and list features of the model.
    categorical_features: tuple[str, ...] = ("gender", "country", "city")
    list_features: tuple[str, ...] = ("brand", "department", "category")
    numeric_features: tuple[str, ...] = ("age",)
    # Boosted trees.
    max_iter: int = 200
    max_depth: int = 5
    step_size: float = 0.1
    max_bins: int = 32
    model_seed: int = 42
    threshold: float = 0.5
    # Regression over the next brand: L2 penalties to choose from, and optimiser rounds.
    brand_penalties: tuple[float, ...] = (0.01, 0.03, 0.1, 0.3)
    brand_rounds: int = 100
    # Training rows per partition of the boosted-tree input.
    rows_per_training_partition: int = 50_000
    # Hash-prefix buckets used to spread ranked windows over many tasks.
    rank_bucket_hex_digits: int = 3


DEFAULT = Config()
