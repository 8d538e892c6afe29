"""Attribution, prediction and planning with fitted models.

Per-channel parameters are kept in DataFrames, so the same algorithm handles any number of channels. A fit that does
not converge raises an error. Each model has an entry point that takes ``(spark, data_dir)`` and runs it on a data
directory.
"""
