"""Machine learning models trained on stored network traffic."""
