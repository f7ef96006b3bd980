"""Historical wind statistics per station."""
