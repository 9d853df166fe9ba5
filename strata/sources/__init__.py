"""Where data comes from and goes to: feed readers and the versioned layer tables."""
