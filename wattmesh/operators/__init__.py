"""DataFrame-to-DataFrame operators of the register pipeline."""
