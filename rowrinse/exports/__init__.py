"""Transaction exports for analysts: typed, encoded, pseudonymized, aggregated or sampled."""
