"""DataFrame -> DataFrame operators: scope, keys, perturbation, effects, remapping, arrivals."""
