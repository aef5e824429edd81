"""DataFrame operators of the five data products."""
