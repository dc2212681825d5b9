"""Reusable DataFrame transformations that tolerate key skew."""
