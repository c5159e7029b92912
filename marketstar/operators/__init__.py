"""Reusable DataFrame operators: surrogate keys, audits and ranking."""
