"""Positions, returns and risk of trading models, computed with Spark."""

__version__ = "0.1.0"
