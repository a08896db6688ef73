"""Preparation of training text: search, deduplication, filtering, mixing and
packing of document tables at cluster scale.

Each module holds one operator on DataFrames; ``queries`` applies them with
production parameters to a folder of tables.
"""
