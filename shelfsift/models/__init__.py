"""Models trained on the product catalog.

Each model module provides ``train`` and ``predict``. The category and price models are DataFrames with
one row per token, trained by aggregation and applied with a join, so they scale to the catalog's full
vocabulary and training is deterministic. The match model is a small Spark ML logistic regression.
"""
