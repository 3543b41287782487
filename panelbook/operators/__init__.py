"""DataFrame-to-DataFrame transformations of catalogs, panels and star schemas."""
