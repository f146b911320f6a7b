"""Structured Streaming jobs that incrementally update graph results as data arrives."""
