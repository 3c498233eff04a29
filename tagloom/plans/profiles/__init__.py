"""Build, merge and maintain tag profiles."""
