"""The duration model against the mean, on rides it never saw."""

import os

import numpy as np

from tidemark.plans.analytics import trip_duration_model


def test_duration_model_is_no_worse_than_the_mean(spark, data_dir):
    """Durations in the tables follow none of the model's inputs, so the mean is the best guess there."""
    rides = trip_duration_model(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    held = rides["held_out"].to_numpy()
    actual, predicted = np.log1p(rides["duration_seconds"].to_numpy()), np.log1p(rides["predicted_seconds"].to_numpy())
    error = ((actual - predicted)[held] ** 2).mean()
    assert error <= 1.001 * ((actual[held] - actual[~held].mean()) ** 2).mean()
