"""Models trained on sensor fleet data."""
