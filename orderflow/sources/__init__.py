"""Declared schemas, typed table reads, job workspaces, serial ids and bronze loads."""
