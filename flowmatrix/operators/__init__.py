"""DataFrame -> DataFrame steps: registry, captures, flows, pairs, institutions, matrix, ordering."""
