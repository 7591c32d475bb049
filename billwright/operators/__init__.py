"""Billing logic implemented as DataFrame transformations."""
