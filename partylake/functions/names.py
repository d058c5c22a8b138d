"""Display names of documented names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCRIPT_KEYS = ("Script", "ScriptStatus")


def display_name(name: Column) -> Column:
    """``"Last, First (others)"`` from a documented-name map.

    Script keys are ignored.  With both a last and a first name the other
    values follow in brackets, in part order, when any remain; otherwise all
    values are joined by spaces.  Null for a null or empty name.
    """
    m = F.map_filter(name, lambda k, v: ~k.isin(*SCRIPT_KEYS))
    has_both = F.map_contains_key(m, "Last Name") & F.map_contains_key(m, "First Name")
    others = F.map_values(F.map_filter(m, lambda k, v: ~k.isin("Last Name", "First Name")))
    values = F.map_values(m)
    bracket = F.when(F.size(F.filter(others, lambda v: v.isNotNull())) > 0,
                     F.concat(F.lit(" ("), F.array_join(others, " "), F.lit(")"))).otherwise(F.lit(""))
    both = F.concat(F.coalesce(F.element_at(m, F.lit("Last Name")), F.lit("")), F.lit(", "),
                    F.coalesce(F.element_at(m, F.lit("First Name")), F.lit("")), bracket)
    plain = F.when(F.size(F.filter(values, lambda v: v.isNotNull())) > 0, F.array_join(values, " "))
    return F.when(name.isNull(), F.lit(None).cast("string")).when(has_both, both).otherwise(plain)
