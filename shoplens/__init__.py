"""shoplens: e-commerce behaviour analytics on Spark.

From a log of view, cart and purchase events it cleans sessions, keeps repeat
buyers, ranks them into Gold, Silver and Bronze tiers by recency, frequency
and spend, and reports on revenue, activation, funnels, orders, discount-led
baskets and when customers browse and buy.
"""

__version__ = "0.1.0"
