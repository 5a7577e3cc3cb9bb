"""starmart: a Spark-native retail sales warehouse.

Flat sales extracts are profiled, deduplicated and normalized into keyed
operational tables, flattened into a star schema (category, customer and
calendar dimensions around an order fact), checked, loaded and reported on.
Every step is a DataFrame transformation that Catalyst plans and the cluster
executes; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
