"""Analytics beyond the report: daily series, drill-downs, estimates, groups and models."""
