"""Models trained on warehouse history. Features use window functions and training is distributed."""
