"""Models on ``pyspark.ml``: churn, vector classifiers and clustering,
frequent itemsets, matrix-factorisation recommendations and sentiment."""
