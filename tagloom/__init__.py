"""Spark jobs that build tag profiles from behaviour logs and export them to key-value stores."""
