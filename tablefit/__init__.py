"""tablefit: table profiling, feature preparation and explainable model fitting on Spark.

Every job is a Spark DataFrame program: profiles are aggregates, fitted
transformers are small statistics tables applied as projections or joins,
neighbour search is a cell-keyed equi-join, and model training loops run
Spark aggregates with only model-sized state on the Spark driver.
"""

__version__ = "0.1.0"
