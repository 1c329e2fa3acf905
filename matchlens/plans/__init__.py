"""Compositions of operators into the jobs a data team runs: marts, daily run, reference load, lab."""
