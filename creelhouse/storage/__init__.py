"""Output storage: versioned folders, scratch tables and single files."""
