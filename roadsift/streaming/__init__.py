"""Structured Streaming jobs over accident and casualty deliveries."""
