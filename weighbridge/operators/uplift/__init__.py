"""Response models for treatment and control groups, uplift estimation and propensity scoring."""
