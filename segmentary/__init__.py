"""Customer segmentation on Spark.

From raw purchase lines and a product catalogue, the package cleans and audits the data, measures each
customer's recency, frequency and monetary value (RFM), scores and labels customers with ranked rules,
clusters them with K-Means, compares both methods by silhouette and produces segment reports and exports.
Every step is a function from DataFrame to DataFrame that runs distributed on a Spark cluster.
"""

__version__ = "0.1.0"
