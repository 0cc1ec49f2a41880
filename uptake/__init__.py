"""Spark jobs for propensity modelling on wide subscriber tables."""

__version__ = "0.1.0"
