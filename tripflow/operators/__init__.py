"""DataFrame operators of the trip pipeline.

* :mod:`.cleaning` -- duration, rule filters, rule outcomes and failure counts.
* :mod:`.enrich` -- the ten trip features and the speed limit.
* :mod:`.reports` -- report declarations, exact totals and the grouping-sets cube.
* :mod:`.zones` -- the size-checked zone join and the zone reports.
* :mod:`.insights` -- shares, peak periods and reconciliation.
* :mod:`.demand` -- further breakdowns by borough, service zone, week and rate code.
* :mod:`.profile` -- NULL counts, duplicates, samples, files and partitions.
* :mod:`.views` -- SQL views and the cached table for interactive queries.
"""
