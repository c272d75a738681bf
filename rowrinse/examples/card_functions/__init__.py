"""Example UDF package. Each module defines a single-argument function of the same name."""
