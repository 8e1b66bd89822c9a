"""Deterministic models that impute missing graph attributes or characterize stations."""
