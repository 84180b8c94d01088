"""DataFrame-to-DataFrame operators; each works on bounded or unbounded input."""
