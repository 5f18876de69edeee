"""DataFrame-to-DataFrame operators over the request log tables."""
