"""Jobs that merge typed readings into fact and dimension tables."""
