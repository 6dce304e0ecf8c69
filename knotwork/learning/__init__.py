"""Machine learning on graphs: splits, batches, sampling, training and evaluation."""
