"""Structured Streaming versions of staging, replicas, the customer
dimension, the fact and change counts."""
