"""Models trained on the event history. Each forecast is fitted only on events before its cutoff."""
