"""Warehouse views and the business reports built on them."""
