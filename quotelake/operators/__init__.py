"""DataFrame-to-DataFrame transformations of the quote layers."""
