"""dimkit: build and maintain a dimensional sales warehouse with Spark DataFrames.

The package loads a star schema (customer, product and date dimensions plus a
sales fact table) from a normalised source, keeps type-2 history for products,
loads facts incrementally in batch or as a stream, checks data quality between
steps, imports delimited, JSON and XML data and exports nested JSON.
"""

__version__ = "0.1.0"
