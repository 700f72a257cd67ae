"""DataFrame-to-DataFrame operators of the session and tier model."""
