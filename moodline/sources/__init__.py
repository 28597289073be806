"""Data I/O: table schemas, transcript and lexicon files, directories and catalog tables."""
