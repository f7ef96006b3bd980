"""Wind monitoring on Spark: poll stations, publish readings, alert, store and analyse them."""

from gustline.settings import Settings

__all__ = ["Settings"]
__version__ = "0.1.0"
