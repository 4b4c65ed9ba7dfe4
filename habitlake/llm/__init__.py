"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and keeps whole tables whole: nothing is
sampled, capped or truncated unless its documentation says so. Operators that need an
intermediate table write it below the cluster's shared folder, so a lost executor costs
only the tasks it ran.
"""
