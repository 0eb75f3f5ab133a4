"""Energy usage per period, computed from the `first_x` and `last_x` columns of a summary row.

Deltas are computed within a period: they are zero for a single reading and negative after a counter
reset. Usage between one period's last reading and the next period's first is counted in neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.schema import EXPORT_REGISTERS, IMPORT_REGISTERS

ENERGY_TYPE = "decimal(28,3)"

# Daily values above this threshold indicate a counter reset or bad data, not household usage.
MAX_PLAUSIBLE_DAILY_KWH = 500


def delta(*counters: str) -> Column:
    """Sum the counter deltas, returning null if any first or last value is null."""
    delta_sql = " + ".join(f"(last_{name} - first_{name})" for name in counters)
    return F.expr(f"CAST({delta_sql} AS {ENERGY_TYPE})")


def null_safe_delta(*counters: str) -> Column:
    """Sum the counter deltas, treating a delta as zero if its first or last value is null."""
    delta_sql = " + ".join(
        f"coalesce(last_{name} - first_{name}, 0)" for name in counters
    )
    return F.expr(f"CAST({delta_sql} AS {ENERGY_TYPE})")


def imported_energy() -> Column:
    """Return the energy imported from the grid across both tariffs."""
    return null_safe_delta(*IMPORT_REGISTERS)


def exported_energy() -> Column:
    """Return the energy exported to the grid across both tariffs, as a positive amount."""
    return null_safe_delta(*EXPORT_REGISTERS)


def net_consumption() -> Column:
    """Return import minus export, or null if any register's first or last value is null."""
    return (delta(*IMPORT_REGISTERS) - delta(*EXPORT_REGISTERS)).cast(ENERGY_TYPE)
