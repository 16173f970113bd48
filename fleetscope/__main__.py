"""``python -m fleetscope``: the same command line as ``python -m fleetscope.jobs``."""

from fleetscope.jobs import main

main()
