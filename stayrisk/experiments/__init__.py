"""Datasets, experiments and hold-out prediction for the modelling study."""
