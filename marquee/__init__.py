"""marquee: a Spark-native movie recommender.

Charts, content similarity and collaborative filtering over rating logs and movie
metadata, written as DataFrame jobs that Catalyst plans and Spark distributes.
"""
