"""kernelhouse: a Spark-native warehouse and analytics library for battery-powered sensor fleets.

The library keeps sensor readings in a star schema (zones, nodes, calendar days and a reading fact),
loads raw radio messages into it with validation and quarantine, and reports on energy use,
environmental trends, approximation quality, battery life and zone health.  It also selects
epsilon-kernels (small subsets of readings that keep the directional width of the measurements),
models radio energy, samples readings and raises alerts, in batch and as Structured Streaming jobs.

Every function takes and returns Spark DataFrames; nothing is collected to the driver.
"""

__version__ = "0.1.0"
