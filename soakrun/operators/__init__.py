"""DataFrame operators: series assembly, blocked windows, cleaning, plateaus,
spikes, phase ranges, statistics and exponential averages."""
