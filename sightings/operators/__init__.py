"""DataFrame-to-DataFrame operators over landed rows and state tables."""
