"""Definitions of the two count programmes, which share a schema but exclude different modes."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

PEDESTRIANS = "Pedestrians"

# The publisher's labels for motor traffic: the total and its eight vehicle classes.
MOTOR_TOTAL = "All motor vehicles"
MOTOR_MODES = (
    MOTOR_TOTAL,
    "Buses",
    "Cars",
    "Coaches",
    "Heavy goods vehicles (HGVs)",
    "Light goods vehicles (LGVs)",
    "Medium goods vehicles (MGVs)",
    "Motorcycles",
    "Taxis",
)


@dataclass(frozen=True)
class Programme:
    """A count programme's output label, storage locations and modes excluded during staging."""

    name: str
    table_prefix: str
    lake_folder: str
    excluded_modes: tuple[str, ...]

    def table(self, suffix: str) -> str:
        """Return the programme's table name for the given suffix."""
        return f"{self.table_prefix}_{suffix}"

    @property
    def counts_table(self) -> str:
        """The name of the table that holds the programme's unfiltered counts."""
        return self.table("counts")


STRATEGIC = Programme("strategic", "strategic", "raw/active_counts", (PEDESTRIANS,))
CYCLEWAYS = Programme("cycleways", "cycleway", "raw/cycleways", MOTOR_MODES)
PROGRAMMES = (STRATEGIC, CYCLEWAYS)


def union_by_programme(tables: dict[Programme, DataFrame]) -> DataFrame:
    """Union the per-programme DataFrames, adding the programme name as the first column."""
    labelled_dfs = [
        df.select(lit(programme.name).alias("programme"), "*")
        for programme, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
