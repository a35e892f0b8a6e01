"""Shared parameters of the failure-risk pipeline.

One frozen object carries the column layout of the sensor readings and every
tunable of labelling, feature building, training and scoring, so that a
training job and a scoring job built from the same configuration agree on
feature names and order.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# Operating settings and sensor channels of a turbofan reading, in file order.
SETTING_COLS: tuple[str, ...] = ("op_1", "op_2", "op_3")
SENSOR_COLS: tuple[str, ...] = tuple(f"s_{i}" for i in range(1, 22))
MEASURE_COLS: tuple[str, ...] = SETTING_COLS + SENSOR_COLS

# Statistics computed per sensor, in the order they appear in a feature row.
STATS: tuple[str, ...] = ("mean", "std", "min", "max")

# Columns of a feature table that are not model inputs.
FEATURE_ID_COLS: tuple[str, ...] = ("engine_id", "cycle", "rul", "will_fail_within_horizon")

MODEL_NAME = "LogisticRegression + StandardScaler"
DEFAULT_MODEL_VERSION = "logreg_v1"


@dataclass(frozen=True)
class FleetConfig:
    """Parameters of labelling, rolling features, training and scoring.

    ``block_cycles`` is the width, in cycle numbers, of the blocks a long
    engine history is cut into, so that no single engine has to be processed
    by one task; it changes how work is spread, never the results.
    """

    horizon: int = 30
    window: int = 30
    min_periods: int = 10
    test_size: float = 0.2
    seed: int = 42
    c: float = 1.0
    max_iter: int = 2000
    tol: float = 1e-8
    threshold: float = 0.5
    model_version: str = DEFAULT_MODEL_VERSION
    sensors: tuple[str, ...] = field(default=SENSOR_COLS)
    block_cycles: int = 1 << 16
    broadcast_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.window < 1:
            raise ValueError("window must be at least 1")
        if self.min_periods > self.window:
            raise ValueError(f"min_periods={self.min_periods} must not exceed window={self.window}")
        if not 0.0 < self.test_size < 1.0:
            raise ValueError("test_size must lie strictly between 0 and 1")
        if self.block_cycles < 1:
            raise ValueError("block_cycles must be positive")

    def with_(self, **changes) -> "FleetConfig":
        return replace(self, **changes)

    def frame_order(self, tie: str) -> list[str]:
        """Columns that order readings of equal cycle: ``tie``, then the values,
        so that only exact repeats are left in any order."""
        return [tie, *(c for c in SETTING_COLS + self.sensors if c != tie)]

    def feature_names(self) -> list[str]:
        """Model input names, sensor by sensor, each as mean, std, min, max."""
        return [f"{s}_{stat}_w{self.window}" for s in self.sensors for stat in STATS]


DEFAULT = FleetConfig()
