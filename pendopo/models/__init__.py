"""Models for planning and missing-value imputation.

Each module provides `examples` (`build_examples` in `arrival_load`) to prepare a dataset, `train`
to fit on a subset and save the model to a folder, and `score` to apply the saved model. `score`
never reads the target column.
"""
