"""Operators on DataFrames: counting, pivots, preparation, change capture and decoding, graphs, layouts, objects."""
