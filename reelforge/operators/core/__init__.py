"""Skew-resistant ranking, quantiles, joins and tiling."""
