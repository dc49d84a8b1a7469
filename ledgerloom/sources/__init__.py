"""Sources: the delivered tables, real book files and the stored spine."""
