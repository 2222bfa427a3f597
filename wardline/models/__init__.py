"""Training, scoring and per-feature explanation of risk models."""
