"""Order history and run history derived from the nightly extracts."""
