"""Derive metadata from a published file's key (path)."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, substring_index, when

from velotally.programmes import CYCLEWAYS, PROGRAMMES, STRATEGIC


def file_name(key: Column) -> Column:
    """Extract the file name from a key."""
    return substring_index(key, "/", -1)


def is_csv(key: Column) -> Column:
    """Check whether the key ends in ``.csv``, which excludes backups and notes."""
    return key.endswith(".csv")


def programme_of(key: Column) -> Column:
    """Infer a file's programme from the publisher's naming conventions, or return null if neither matches.

    Cycleways file names include the programme name. Strategic file names do not, so they are
    identified by their spring counting season.
    """
    is_strategic = (
        key.rlike("(?i)spring") & ~key.rlike("(?i)autumn") & ~key.contains("Cycleways")
    )
    return when(key.contains("Cycleways.csv"), CYCLEWAYS.name).when(
        is_strategic, STRATEGIC.name
    )


def object_name(programme_name: Column, name: Column) -> Column:
    """Build the name of a file's Parquet object in its programme's lake folder."""
    folder = coalesce(
        *(
            when(programme_name == programme.name, programme.lake_folder)
            for programme in PROGRAMMES
        )
    )
    return concat(folder, lit("/"), replace(name, lit(".csv"), lit(".parquet")))
