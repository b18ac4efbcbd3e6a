"""Cut point search. See :mod:`classbins.fitting.search` for the entry point."""

from pyspark import cloudpickle

from classbins.fitting import ceilings, drafts, greedy, tasks

# Pickle these modules by value so the package does not have to be installed on the executors.
for _module in (ceilings, drafts, greedy, tasks):
    cloudpickle.register_pickle_by_value(_module)
