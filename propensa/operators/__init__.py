"""DataFrame -> DataFrame operators of the propensity workload."""
