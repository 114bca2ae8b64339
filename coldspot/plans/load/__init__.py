"""Jobs that load raw files into the star schema."""
