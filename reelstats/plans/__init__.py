"""Analyses that transform rating, movie and user DataFrames into results."""
