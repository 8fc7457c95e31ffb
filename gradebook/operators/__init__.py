"""DataFrame operators: parsing, validation, warehouse merges, metrics, ranking, audit."""
