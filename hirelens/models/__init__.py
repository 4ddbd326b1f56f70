"""Prediction and clustering models trained on the tables with Spark ML.

Supervised models train on rows before a cutoff date and score all other rows. The actual value is returned
alongside the prediction where known, so every result can also be used for holdout evaluation.
"""
