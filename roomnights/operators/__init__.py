"""Domain-agnostic DataFrame operators, designed to tolerate skew from a hot key."""
