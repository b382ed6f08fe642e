"""Jobs that load the star schema from staging and maintain it."""
