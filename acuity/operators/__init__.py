"""DataFrame-to-DataFrame transformations. Operators do not handle storage paths or write output."""
