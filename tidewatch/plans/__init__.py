"""Runs that chain the operators over one set of input tables."""
