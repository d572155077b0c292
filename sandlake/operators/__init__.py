"""DataFrame-to-DataFrame operators over messages, raw rows, raw-zone lines and ranking files."""
