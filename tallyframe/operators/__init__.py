"""Reusable grouped operators."""
