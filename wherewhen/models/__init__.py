"""Models that predict incident class probabilities by location and hour, and tools to evaluate them."""
