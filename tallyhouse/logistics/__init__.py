"""Logistics analytics: delivery times, backlog, geolocation and shipping distances."""
