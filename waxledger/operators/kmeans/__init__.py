"""K-means over a DataFrame of vectors with sparse binary features (``indices``) and dense features (``numbers``).

Initialization and every iteration make full passes over the vectors: each task computes partial
sums per centre, and only those sums are collected. MLlib's KMeans is not used because it rejects
k = 1, does not accept initial centres, ignores weights during initialization, gives results that
depend on partitioning, and rescans the data for every k and seed.
"""

from pyspark import cloudpickle

from waxledger.functions import vector_math
from waxledger.operators.kmeans.fit import Fit
from waxledger.operators.kmeans.placing import assign, clusters_under_each, silhouettes
from waxledger.operators.kmeans.points import Points

__all__ = ["Fit", "Points", "assign", "clusters_under_each", "silhouettes"]

# Pickle vector_math by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(vector_math)
