"""Structured Streaming jobs that keep the lake's tables current as data arrives."""
