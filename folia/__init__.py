"""folia: labelled image datasets on Spark.

Turns image folders into tables, validates and profiles them, makes exact
and reproducible splits, balances classes through augmentation, extracts
features, trains MLlib classifier heads, reports their quality and scores
images in batch or as a Structured Streaming feed of frames.

Every operator is a ``DataFrame -> DataFrame`` function, so they compose
with ``df.transform``.
"""

__version__ = "0.1.0"
