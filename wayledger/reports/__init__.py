"""The eleven standard reports. Each runs on a loaded mart or directly on the raw sources."""
