"""Customer analytics: cohorts, retention, RFM segments, campaign lists, reach and identities."""
