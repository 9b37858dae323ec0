"""Profiling of staged data before modelling: sizes, keys, grain, record versions and product names."""
