"""DataFrame operators: business rules, reports, metrics, sketches and models."""
