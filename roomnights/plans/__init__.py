"""End-to-end jobs that orchestrate loading, modelling and testing."""
