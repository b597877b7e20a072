"""kstable: consensus k-means on Spark DataFrames.

Draws reproducible resamples, fits many k-means models at once, measures how
consistently pairs of points land together across resamples, chooses the most
stable cluster count and refits on all points.  Every step is a DataFrame plan;
only per-model state (centres) and score rows reach the Spark driver.
"""

__version__ = "0.1.0"
