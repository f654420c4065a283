"""Models fitted on the one-minute bars of the warehouse."""
