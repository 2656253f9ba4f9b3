"""Order, catalogue and sales analytics on Spark for sellers who trade on several marketplaces."""

__version__ = "0.1.0"
