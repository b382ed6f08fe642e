"""Graph analysis of the airport route network."""
