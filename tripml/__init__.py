"""tripml: distributed binary-classification workbench on Spark.

Raw taxi trip records go in; cleaned feature tables, reproducible splits,
fitted MLlib classifiers and exact evaluation tables (AUC, ROC and
precision-recall curves, confusion matrices, model rankings) come out.
Every operator takes and returns DataFrames, so the same code runs on a
laptop session and on a cluster.
"""

__version__ = "0.1.0"
