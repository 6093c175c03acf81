"""Structured Streaming jobs and the per-micro-batch keyed sink they write."""
