"""Structured Streaming jobs that keep the funnel, customer-status and pacing tables current."""
