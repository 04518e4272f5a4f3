"""Reusable DataFrame operators of the close: periods, residuals, differences,
rates, summaries and dimension lookups."""
