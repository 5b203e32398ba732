"""Readers for raw inputs and the JSON loaders that type them."""
