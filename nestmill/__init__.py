"""Nestmill turns nested JSON from files and web APIs into validated relational tables on Spark."""

__version__ = "0.1.0"
