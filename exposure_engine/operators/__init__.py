"""DataFrame -> DataFrame operators of the exposure pipeline."""
