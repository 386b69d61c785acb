"""Slow, pure-Python reference implementations of the jobs. Used as test oracles; they share no library code."""
