"""Reusable DataFrame transformations.

A *series* is a DataFrame with one row per ``keys`` and ``sale_date``, as produced by ``rollup``.
Series operators take those ``keys`` as an argument, so they work at chain, store or store-product
granularity.
"""
