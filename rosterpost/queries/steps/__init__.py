"""Individual steps of the mailing list pipeline, each run on a full export to help debug incorrect values."""
