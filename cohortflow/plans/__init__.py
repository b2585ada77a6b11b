"""End-to-end runs: building, storing, publishing and refreshing the outputs."""
