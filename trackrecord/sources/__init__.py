"""Readers for inputs, and writers for stores and intermediate results."""
