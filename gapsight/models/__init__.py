"""Models that predict gaps and lapses."""
