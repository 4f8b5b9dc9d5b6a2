"""Models trained on orders before a cutoff date and evaluated on later data."""
