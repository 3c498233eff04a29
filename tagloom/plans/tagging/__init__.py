"""Rule file loading, tagging jobs and reports for rule authors."""
