"""DataFrame transformations that neither read the system clock nor write to tables.

``joins``, ``ranking``, ``timeline``, ``matching``, ``quantiles`` and ``cooldowns`` are skew-aware
building blocks that spread a high-volume cell across tasks; the other modules build on them.
"""
