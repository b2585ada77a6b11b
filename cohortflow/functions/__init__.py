"""Formulas as Spark Column expressions."""
