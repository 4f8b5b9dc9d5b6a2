"""Revenue reports, dashboard marts, reconciliations, and seller and product analyses."""
