"""Warehouse models: staging views, enriched daily reports, dimensions and marts.

Each model is a function of its upstream DataFrames. An accompanying job, named after the model,
builds it standalone from the source tables. :mod:`epipanel.plans.build` builds all models
together.
"""
