"""DataFrame operators of the lapse early-warning library."""
