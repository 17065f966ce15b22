"""Train a separate gradient-boosted model per series, which MLlib does not support.

See ``pooled_trees`` for a single model, either pooled across series or fitted at chain level.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.columns import DATE, FEATURES, SALES, Keys
from retailcast.estimators.trees import fit_boosted_trees
from retailcast.functions.missing import all_finite
from retailcast.operators.features import IS_FINITE, filter_finite_rows
from retailcast.operators.per_series import (
    Record,
    SeriesArrays,
    fit_per_series,
    mask_test_values,
)
from retailcast.settings import Boosting


def boosting_forecasts(
    split_df: DataFrame,
    keys: Keys,
    features: Sequence[str] = FEATURES,
    target: str = SALES,
    settings: Boosting = Boosting(),
    min_train: int = 1,
) -> DataFrame:
    """Fit boosted trees on each series' training rows and return a ``forecast`` per test date."""

    def fit_and_predict(arrays: SeriesArrays) -> Iterator[Record]:
        # Round to float32 so that floating-point noise in daily totals, which depends on summation
        # order, cannot break ties between equally good splits.
        matrix = np.array(
            [arrays[name] for name in (*features, target)], np.float32
        ).astype(float)
        train = matrix[:, ~arrays["is_test"]]
        test = matrix[:-1, arrays["is_test"]]
        if train.shape[1] >= min_train and test.size:
            trees = fit_boosted_trees(
                np.ascontiguousarray(train[:-1]), train[-1], settings
            )
            forecasts = sum(tree.predict(test) for tree in trees)
            for date, forecast in zip(
                arrays[DATE][arrays["is_test"]].tolist(), forecasts
            ):
                yield {DATE: date, "forecast": forecast}

    flagged_df = split_df.withColumn(
        IS_FINITE, F.col("is_test") | all_finite([*features, target])
    )
    masked_df = mask_test_values(filter_finite_rows(flagged_df), target)
    input_cols = [*features, target, "is_test"]
    output_schema = f"{DATE} date, forecast double"
    return fit_per_series(masked_df, keys, input_cols, fit_and_predict, output_schema)
