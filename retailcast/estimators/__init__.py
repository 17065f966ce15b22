"""Per-series NumPy estimators that run inside Spark tasks.

They are used only where neither Spark SQL nor MLlib can fit a separate model per series.
Splitting, model selection, joining to actuals and scoring are in ``retailcast.operators``.
"""
