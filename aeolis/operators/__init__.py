"""DataFrame-to-DataFrame operators: cleaning, scoping, joins, modelling, quality, reports."""
