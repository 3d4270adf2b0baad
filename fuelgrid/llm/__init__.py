"""Operators that prepare text for training language models.

Their Python functions travel with the tasks, so executors need no copy of the package.
"""

from fuelgrid.session import ship_code

ship_code()
