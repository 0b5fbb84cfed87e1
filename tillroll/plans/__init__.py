"""Multi-step plans: the full report run, exports, drop-file loading and merges."""
