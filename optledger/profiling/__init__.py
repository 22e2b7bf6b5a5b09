"""Estimates for planning: sketch-based cardinality, overlap and lag, plus STOP risk prediction."""
