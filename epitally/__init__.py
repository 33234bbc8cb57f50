"""Case counting for disease surveillance on Spark.

Combines a case registry, electronic lab reports and a community screening feed into a line list with
one row per person, dashboard reports and data-quality audits. The main entry point is `Caseload`.
"""

import sys

from pyspark import cloudpickle

from epitally.operators.residency import Area
from epitally.plans.caseload import Caseload
from epitally.rules import DEFAULT_RULES, INCLUSIVE_RULES, CaseRules, KeywordRule

__all__ = [
    "DEFAULT_RULES",
    "INCLUSIVE_RULES",
    "Area",
    "CaseRules",
    "Caseload",
    "KeywordRule",
]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
