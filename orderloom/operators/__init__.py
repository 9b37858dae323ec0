"""Generic DataFrame operators, parameterized by column name and independent of the retail domain.

Each is designed for skewed input, where a single key may account for a large share of the rows.
"""
