"""DataFrame -> DataFrame operators: signals, spectra, features, splits, models."""
