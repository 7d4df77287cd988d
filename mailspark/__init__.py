"""Topic modelling of e-mail archives on Spark.

The package turns directory trees of raw message files into a parsed
``emails`` table, builds vocabularies and term-count vectors, fits and saves
LDA topic models, describes topics by their heaviest terms and scores unseen
mail against a saved model.  Every step is a DataFrame transformation, so the
work is planned by Catalyst and runs on the executors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
