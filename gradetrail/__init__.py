"""School inspection histories that track each school across URN changes."""

__version__ = "0.1.0"
