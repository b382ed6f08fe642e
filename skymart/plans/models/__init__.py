"""Delay, cancellation and traffic models. Predictive models use a time-based train/test split."""

# Data from this source year onward is held out for testing.
TEST_YEAR = 2023
