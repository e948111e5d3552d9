"""Writers: topic folders in the wire schema, and the console."""
