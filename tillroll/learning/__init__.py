"""Machine learning models trained on the sales history.

Each job trains only on data dated before the period that it scores. It saves its model to
``<folder>/model`` and its evaluation metrics for that period to ``<folder>/quality``. The folder must
be new, so a model that is in use is never overwritten.
"""
