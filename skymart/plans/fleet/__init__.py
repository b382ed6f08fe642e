"""Aircraft-level queries. These read from staging because the fact table has no tail number."""
