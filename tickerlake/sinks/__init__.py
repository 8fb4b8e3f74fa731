"""Writes: the stored tables that loads append to and jobs read back."""
