"""Model training and inference. Rows stay on the executors; only model-sized results are collected."""
