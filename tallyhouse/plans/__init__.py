"""Multi-step pipelines: warehouse load, exports and full refresh."""
