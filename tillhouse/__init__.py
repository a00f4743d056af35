"""Tillhouse: loading, cleaning, modelling and analysing an online shop's data on Spark."""

__version__ = "0.1.0"
