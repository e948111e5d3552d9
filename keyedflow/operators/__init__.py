"""DataFrame-to-DataFrame operators over decoded topic records."""
