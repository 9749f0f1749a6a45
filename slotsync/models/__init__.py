"""Lightweight models trained on appointment data, for planning and imputing missing values.

Each model is fitted on aggregated counts rather than individual rows, so only the first pass scales
with table size. Predictive models train only on appointments before a cut-off, leaving later ones
as a holdout set.
"""
