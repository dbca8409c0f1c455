"""DataFrame -> DataFrame transformations: decoding, windows, reports."""
