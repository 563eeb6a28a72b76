"""Models fitted to accepted orders."""
