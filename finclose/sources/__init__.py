"""Readers of the close's raw inputs and writers of its stage tables."""
