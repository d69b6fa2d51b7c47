"""Column-level helpers shared by the jobs."""

from venturelens.functions.columns import (
    is_missing,
    round_half_away,
    seeded_hash,
    seeded_unit,
)
from venturelens.functions.periods import (
    NETWORK_SPLIT,
    PERIOD_MODEL_ROUTING,
    PERIOD_MODEL_TRAINING,
    TREE_SPLIT,
    period_thirds,
    time_period_code,
)

__all__ = [
    "is_missing", "round_half_away", "seeded_hash", "seeded_unit",
    "NETWORK_SPLIT", "PERIOD_MODEL_ROUTING", "PERIOD_MODEL_TRAINING",
    "TREE_SPLIT", "period_thirds", "time_period_code",
]
