"""Whole jobs composed from the operators: the report plan and its per-step entry points."""
