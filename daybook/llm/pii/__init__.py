"""Replace personal data and credentials with synthetic values of the same kind."""
