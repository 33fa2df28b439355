"""Domain-agnostic DataFrame operators used to compose the plans."""
