"""Company risk profiles from messy event feeds, computed on Spark."""

__version__ = "0.1.0"
