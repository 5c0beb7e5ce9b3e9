"""Continuous jobs over the landing folder of fetch responses."""
