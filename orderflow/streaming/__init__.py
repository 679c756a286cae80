"""Structured Streaming jobs whose final state equals their batch forms."""
