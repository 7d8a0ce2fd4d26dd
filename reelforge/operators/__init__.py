"""DataFrame transformations and fitted models.

* ``core``: skew-resistant ranking, quantiles, joins and tiling.
* ``catalog``: parsing, enrichment, genre association rules and trends.
* ``ratings``: statistics, splits and hit labels.
* ``search``: substring, pattern and fuzzy joins, and the searches built on them.
* ``recommend``: co-rating neighbours, content similarity and routing.
* ``learning``: features, models, scoring, evaluation, clustering and projection.
"""
