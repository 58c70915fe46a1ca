"""tillstack: a layered retail sales warehouse built from Spark DataFrame operators.

Raw invoice lines become a cleaned sales fact table, four summary tables (customer,
product, day, country) and four metric tables (customer segments, monthly trend, top
products, repurchase rate).  Every step is a pure DataFrame-to-DataFrame function, so the
same code runs on a laptop session or a large cluster.
"""

__version__ = "0.1.0"
