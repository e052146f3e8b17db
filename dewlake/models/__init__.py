"""Statistical models over reviews and products."""
