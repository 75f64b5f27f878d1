"""Models trained on the event log. Those that take a cutoff train only on events before it."""
