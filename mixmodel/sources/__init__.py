"""Readers for the raw inputs: order lines and the four exported sheets."""
