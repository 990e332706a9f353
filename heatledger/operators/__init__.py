"""DataFrame operators: cleaning, series, heat loss, marts, dashboards, audits and checks."""
