"""Fault injection: one fault for each of the sixteen exception codes, with its eligible rows and modifications.

Target rows are always selected from the unmodified tables. The faults are grouped into five families, which can
be injected individually or all together.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tieout.operators import controls
from tieout.parallel import map_concurrently
from tieout.plans.books import Books

FAMILIES = ()
