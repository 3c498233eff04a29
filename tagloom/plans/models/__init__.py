"""Scoring and segmentation models trained on profiles and behaviour."""
