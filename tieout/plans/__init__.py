"""Plans that compose the operators into the Finance data models."""
