"""Column-level formulas: exact decimal means and shares, time buckets, keys and the radio model."""

from kernelhouse.functions.columns import *
