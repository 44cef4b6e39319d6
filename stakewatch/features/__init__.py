"""Feature engineering: transform raw bets into per-bet features."""
