"""DataFrame operators: feeds, cohorts, lifetime value, campaigns, reports and checks."""
