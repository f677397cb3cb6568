"""Table maintenance: corrections, deletions, and transfers to databases and text dumps."""
