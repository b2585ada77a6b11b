"""Keeping the stored outputs current as new export files land."""
