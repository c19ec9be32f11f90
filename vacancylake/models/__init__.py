"""Models trained on the stored ads."""
