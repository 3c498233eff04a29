"""Approximate analytics using bounded-size sketches."""
