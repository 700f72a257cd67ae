"""Scalar column helpers: epoch-millisecond time arithmetic and tier rules."""
