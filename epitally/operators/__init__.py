"""DataFrame transformations: cleaning, linkage, person resolution and skew-safe building blocks."""
