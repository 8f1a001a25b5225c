"""Generic DataFrame operators: period alignment, rollups, statistics, ranking, reshaping, checks."""
