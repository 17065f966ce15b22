"""Default periods and model hyperparameters, passed to operators as arguments."""

from dataclasses import dataclass

SEASONAL_PERIOD = 7
HOLDOUT = 90
HORIZON = 30
N_FOLDS = 6
FOLD_SIZE = 30
# Minimum number of training rows required to fit a per-store model.
MIN_TRAIN = 60

LAGS = (1, 7, 14, 28)
MEAN_SPANS = (7, 28)
STD_SPAN = 7
# Number of preceding rows required to compute all lag and rolling features.
WARM_UP = max(*LAGS, *MEAN_SPANS, STD_SPAN)


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted regression trees with squared error loss.

    MLlib selects each feature's split thresholds from the edges of ``max_bins`` quantile bins.
    """

    n_rounds: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42
    max_bins: int = 256


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest that considers all features at every split.

    Training cost doubles with each level of depth and scales linearly with ``max_bins``. Trees are
    independent, so batches of ``trees_per_part`` are trained concurrently, each with its own seed.
    """

    n_trees: int = 300
    max_depth: int = 8
    seed: int = 42
    max_bins: int = 256
    trees_per_part: int = 75


@dataclass(frozen=True)
class ChainSettings:
    """Period lengths (in days) and tree model hyperparameters for the chain-level workflow."""

    holdout: int = HOLDOUT
    horizon: int = HORIZON
    n_folds: int = N_FOLDS
    fold_size: int = FOLD_SIZE
    boosting: Boosting = Boosting()
    forest: Forest = Forest()

    def __post_init__(self):
        if min(self.holdout, self.horizon, self.n_folds, self.fold_size) < 1:
            raise ValueError("Periods and the number of windows must be at least 1")
