"""Models trained on trip data: tariffs, ride duration, tips, trip type imputation, demand, clusters and anomalies."""
