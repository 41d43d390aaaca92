"""Structured Streaming jobs over the order, item and payment topics."""
