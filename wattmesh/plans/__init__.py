"""Composite jobs: refresh, summary rebuild, publishing and the run ledger."""
