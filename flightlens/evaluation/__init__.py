"""Evaluation of model scores against ground-truth labels.

The functions in this package take a DataFrame with ``score`` and ``label`` columns and a list of grouping columns,
so a single query plan evaluates any number of models, splits or subgroups.
"""
