"""finclose: the monthly financial close of a multi-company group as Spark jobs.

Group consolidation extracts, local reporting packages and journal postings are
turned into monthly movements, reconciled against each other with explicit
difference rows, translated and revalued into EUR, and checked, all as lazy
DataFrame plans over whole tables.
"""

from finclose.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
