"""Column expressions for the account code hierarchy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCOUNT_LEVELS = ("class", "group", "item")
UNCLASSIFIED = "?"


def account_levels(code: Column) -> dict[str, Column]:
    """Split an account code into its hierarchy levels.

    ``4.10.120`` gives class 4, group 4.10 and item 4.10.120. Other formats are unclassified.
    """
    is_well_formed = code.rlike(r"\A[0-9]+\.[0-9]+\.[0-9]+\z")
    return {
        level: F.when(is_well_formed, F.substring_index(code, ".", depth)).otherwise(
            UNCLASSIFIED
        )
        for depth, level in enumerate(ACCOUNT_LEVELS, start=1)
    }
