"""Writers for the reconciliation's outputs."""
