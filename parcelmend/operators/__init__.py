"""DataFrame -> DataFrame operators of the reconciliation, grouped by stage."""
