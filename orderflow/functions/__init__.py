"""Column-level building blocks: JSON judgement, signatures, text and time rules."""
