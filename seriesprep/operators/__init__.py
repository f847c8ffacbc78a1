"""DataFrame-to-DataFrame transformations, independent of file and table I/O."""
