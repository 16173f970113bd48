"""Structured Streaming jobs: continuous splits, pairs, running counts and tables."""

from fleetscope.streaming import jobs
