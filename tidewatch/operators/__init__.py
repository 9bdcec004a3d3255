"""DataFrame -> DataFrame operators of the monitoring system."""
