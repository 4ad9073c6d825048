"""Network topology (sites and cells) and known incidents."""
