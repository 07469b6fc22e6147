"""Large array literals and binary search over sorted arrays."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def constant_array(values: Iterable[int | str], element_type: str = "bigint") -> Column:
    """Build a constant array from a single JSON string, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def lower_bound(sorted_array: Column, value: Column) -> Column:
    """Count the elements smaller than ``value`` in an ascending array, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    max_exponent = F.log2(F.size(sorted_array) + 1).cast("int")
    return F.aggregate(
        F.sequence(max_exponent, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )
